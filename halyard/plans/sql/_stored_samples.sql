-- Accepted rich samples, first received per (server_key, observed_at).
SELECT * EXCLUDE (rn) FROM (
  SELECT h.server_key, h.observed_at, sv.server_id, h.event_id,
         h.metrics.cpu_utilization_percent AS cpu_utilization_percent,
         h.metrics.memory_used_bytes AS memory_used_bytes,
         h.metrics.memory_utilization_percent AS memory_utilization_percent,
         h.metrics.disk_used_bytes AS disk_used_bytes,
         h.metrics.disk_utilization_percent AS disk_utilization_percent,
         h.metrics.storage_free_bytes AS storage_free_bytes,
         h.metrics.disk_read_iops AS disk_read_iops,
         h.metrics.disk_write_iops AS disk_write_iops,
         h.metrics.disk_latency_ms AS disk_latency_ms,
         h.metrics.load_1m AS load_1m,
         h.metrics.network_receive_bps AS network_receive_bps,
         h.metrics.network_transmit_bps AS network_transmit_bps,
         h.metrics.bandwidth_utilization_percent AS bandwidth_utilization_percent,
         h.metrics.network_latency_ms AS network_latency_ms,
         h.metrics.packet_loss_percent AS packet_loss_percent,
         h.metrics.temperature_celsius AS temperature_celsius,
         h.metrics.humidity_percent AS humidity_percent,
         h.metrics.airflow_cfm AS airflow_cfm,
         h.metrics.pue AS pue,
         h.metrics.power_consumption_watts AS power_consumption_watts,
         h.metrics.uptime_seconds AS uptime_seconds,
         h.metrics.uptime_percent AS uptime_percent,
         h.metrics.error_rate_per_minute AS error_rate_per_minute,
         h.metrics.available AS available,
         h.received_at, h.source, h.is_simulated,
         row_number() OVER (PARTITION BY h.server_key, h.observed_at ORDER BY h.received_at, h.event_id) AS rn
  FROM host_samples h JOIN dc_servers sv ON sv.server_key = h.server_key
  WHERE h.metrics IS NOT NULL
    AND h.metrics.cpu_utilization_percent IS NOT NULL AND h.metrics.memory_used_bytes IS NOT NULL
    AND h.metrics.memory_utilization_percent IS NOT NULL AND h.metrics.disk_used_bytes IS NOT NULL
    AND h.metrics.disk_utilization_percent IS NOT NULL AND h.metrics.storage_free_bytes IS NOT NULL
    AND h.metrics.disk_read_iops IS NOT NULL AND h.metrics.disk_write_iops IS NOT NULL
    AND h.metrics.disk_latency_ms IS NOT NULL AND h.metrics.load_1m IS NOT NULL
    AND h.metrics.network_receive_bps IS NOT NULL AND h.metrics.network_transmit_bps IS NOT NULL
    AND h.metrics.bandwidth_utilization_percent IS NOT NULL AND h.metrics.network_latency_ms IS NOT NULL
    AND h.metrics.packet_loss_percent IS NOT NULL AND h.metrics.temperature_celsius IS NOT NULL
    AND h.metrics.humidity_percent IS NOT NULL AND h.metrics.airflow_cfm IS NOT NULL
    AND h.metrics.pue IS NOT NULL AND h.metrics.power_consumption_watts IS NOT NULL
    AND h.metrics.uptime_seconds IS NOT NULL AND h.metrics.uptime_percent IS NOT NULL
    AND h.metrics.error_rate_per_minute IS NOT NULL AND h.metrics.available IS NOT NULL
    AND h.metrics.cpu_utilization_percent BETWEEN 0 AND 100
    AND h.metrics.memory_utilization_percent BETWEEN 0 AND 100
    AND h.metrics.disk_utilization_percent BETWEEN 0 AND 100
    AND h.metrics.bandwidth_utilization_percent BETWEEN 0 AND 100
    AND h.metrics.packet_loss_percent BETWEEN 0 AND 100
    AND h.metrics.humidity_percent BETWEEN 0 AND 100
    AND h.metrics.uptime_percent BETWEEN 0 AND 100
    AND h.metrics.memory_used_bytes >= 0 AND h.metrics.disk_used_bytes >= 0
    AND h.metrics.storage_free_bytes >= 0 AND h.metrics.disk_read_iops >= 0
    AND h.metrics.disk_write_iops >= 0 AND h.metrics.disk_latency_ms >= 0
    AND h.metrics.load_1m >= 0 AND h.metrics.network_receive_bps >= 0
    AND h.metrics.network_transmit_bps >= 0 AND h.metrics.network_latency_ms >= 0
    AND h.metrics.airflow_cfm >= 0 AND h.metrics.power_consumption_watts >= 0
    AND h.metrics.uptime_seconds >= 0 AND h.metrics.error_rate_per_minute >= 0
    AND h.metrics.pue >= 1
    AND h.metrics.temperature_celsius BETWEEN -50 AND 150
) t WHERE rn = 1
