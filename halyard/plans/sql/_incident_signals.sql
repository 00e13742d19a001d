-- Signals tagged with their incident's start: chained while consecutive ones are within 30 minutes.
WITH sig AS {{signals}},
     o AS (SELECT *, CASE WHEN lag(signal_at) OVER (PARTITION BY site_key ORDER BY signal_at) IS NULL
                            OR epoch_us(signal_at) - epoch_us(lag(signal_at) OVER (PARTITION BY site_key ORDER BY signal_at))
                               > 1800000000 THEN 1 ELSE 0 END AS new
           FROM sig),
     g AS (SELECT *, sum(new) OVER (PARTITION BY site_key ORDER BY signal_at, new DESC ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT *, min(signal_at) OVER (PARTITION BY site_key, grp) AS started_at FROM g
