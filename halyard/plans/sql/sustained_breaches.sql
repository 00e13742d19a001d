WITH st AS {{stored_samples}},
     r AS (SELECT server_key, observed_at, cpu_utilization_percent AS v,
                  row_number() OVER (PARTITION BY server_key ORDER BY observed_at, event_id) AS pos,
                  coalesce(cpu_utilization_percent >= 90, false) AS hit
           FROM st),
     h AS (SELECT *, pos - row_number() OVER (PARTITION BY server_key ORDER BY pos) AS grp FROM r WHERE hit)
SELECT server_key, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS sample_count,
       max(v) AS peak_value
FROM h GROUP BY server_key, grp HAVING count(*) >= 3
