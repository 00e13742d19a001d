-- Stored samples 3 or more sample deviations of packet loss from the mean of the 24 before.
WITH st AS {{stored_samples}},
     w AS (SELECT server_key, observed_at, packet_loss_percent AS v,
                  row_number() OVER (PARTITION BY server_key ORDER BY observed_at, event_id) AS seq,
                  avg(packet_loss_percent) OVER w24 AS mean, stddev_samp(packet_loss_percent) OVER w24 AS sd
           FROM st
           WINDOW w24 AS (PARTITION BY server_key ORDER BY observed_at, event_id
                          ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
     s AS (SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE abs(v - mean) / sd END AS score FROM w WHERE seq > 2)
SELECT server_key, observed_at, 'packet_loss_percent' AS metric_name, v AS actual_value, mean AS baseline_value,
       score AS anomaly_score, CASE WHEN score >= 6 THEN 'critical' ELSE 'warning' END AS severity
FROM s WHERE score >= 3
