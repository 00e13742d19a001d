WITH s AS (SELECT unnest(['hour', 'day']) AS grain, * FROM {{stored_samples}} t)
SELECT grain, server_key, date_trunc(grain, observed_at) AS bucket_start, count(*) AS samples,
       avg(cpu_utilization_percent) AS cpu_mean, max(cpu_utilization_percent) AS cpu_max,
       avg(memory_utilization_percent) AS memory_mean, max(memory_utilization_percent) AS memory_max,
       avg(disk_utilization_percent) AS disk_mean, max(packet_loss_percent) AS packet_loss_max,
       avg(power_consumption_watts) AS power_mean_watts, count(*) FILTER (WHERE NOT available) AS unavailable_samples
FROM s GROUP BY ALL
