WITH rs AS {{racked_samples}}
SELECT (SELECT max(observed_at) FROM rs) AS observed_at,
       avg(cpu_utilization_percent) AS cpu_utilization_percent,
       avg(memory_utilization_percent) AS memory_utilization_percent, avg(pue) AS pue,
       avg(uptime_percent) AS uptime_percent
FROM rs WHERE observed_at = (SELECT max(observed_at) FROM rs)
