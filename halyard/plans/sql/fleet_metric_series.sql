WITH per AS (
  SELECT date_trunc('hour', observed_at) AS bucket_start, server_id,
         avg(storage_free_bytes) AS storage_free_bytes, avg(power_consumption_watts) AS power_consumption_watts,
         avg(error_rate_per_minute) AS error_rate_per_minute,
         avg(cpu_utilization_percent) AS cpu_utilization_percent, avg(memory_utilization_percent) AS memory_utilization_percent,
         avg(disk_read_iops) AS disk_read_iops, avg(disk_write_iops) AS disk_write_iops,
         avg(disk_latency_ms) AS disk_latency_ms, avg(bandwidth_utilization_percent) AS bandwidth_utilization_percent,
         avg(network_latency_ms) AS network_latency_ms, avg(packet_loss_percent) AS packet_loss_percent,
         avg(temperature_celsius) AS temperature_celsius, avg(humidity_percent) AS humidity_percent,
         avg(airflow_cfm) AS airflow_cfm, avg(pue) AS pue, avg(uptime_percent) AS uptime_percent
  FROM {{racked_samples}} rs
  WHERE observed_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY ALL)
SELECT bucket_start, count(*) AS servers, avg(cpu_utilization_percent) AS cpu_utilization_percent,
       avg(memory_utilization_percent) AS memory_utilization_percent, avg(packet_loss_percent) AS packet_loss_percent,
       avg(temperature_celsius) AS temperature_celsius, sum(storage_free_bytes) AS storage_free_bytes,
       sum(power_consumption_watts) AS power_consumption_watts, sum(error_rate_per_minute) AS error_rate_per_minute,
       avg(disk_read_iops) AS disk_read_iops, avg(disk_write_iops) AS disk_write_iops,
       avg(disk_latency_ms) AS disk_latency_ms, avg(bandwidth_utilization_percent) AS bandwidth_utilization_percent,
       avg(network_latency_ms) AS network_latency_ms, avg(humidity_percent) AS humidity_percent,
       avg(airflow_cfm) AS airflow_cfm, avg(pue) AS pue, avg(uptime_percent) AS uptime_percent
FROM per GROUP BY bucket_start
