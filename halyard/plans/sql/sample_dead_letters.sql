WITH h AS (SELECT *, metrics AS m FROM host_samples),
c AS (
  SELECT event_id, server_key, observed_at, received_at,
    CASE WHEN m IS NULL THEN 'MISSING_METRICS'
         WHEN m.cpu_utilization_percent IS NULL OR m.memory_used_bytes IS NULL OR m.memory_utilization_percent IS NULL
           OR m.disk_used_bytes IS NULL OR m.disk_utilization_percent IS NULL OR m.storage_free_bytes IS NULL
           OR m.disk_read_iops IS NULL OR m.disk_write_iops IS NULL OR m.disk_latency_ms IS NULL OR m.load_1m IS NULL
           OR m.network_receive_bps IS NULL OR m.network_transmit_bps IS NULL OR m.bandwidth_utilization_percent IS NULL
           OR m.network_latency_ms IS NULL OR m.packet_loss_percent IS NULL OR m.temperature_celsius IS NULL
           OR m.humidity_percent IS NULL OR m.airflow_cfm IS NULL OR m.pue IS NULL OR m.power_consumption_watts IS NULL
           OR m.uptime_seconds IS NULL OR m.uptime_percent IS NULL OR m.error_rate_per_minute IS NULL
           OR m.available IS NULL THEN 'MISSING_READING'
         WHEN NOT (m.cpu_utilization_percent BETWEEN 0 AND 100 AND m.memory_utilization_percent BETWEEN 0 AND 100
                   AND m.disk_utilization_percent BETWEEN 0 AND 100 AND m.bandwidth_utilization_percent BETWEEN 0 AND 100
                   AND m.packet_loss_percent BETWEEN 0 AND 100 AND m.humidity_percent BETWEEN 0 AND 100
                   AND m.uptime_percent BETWEEN 0 AND 100 AND m.memory_used_bytes >= 0 AND m.disk_used_bytes >= 0
                   AND m.storage_free_bytes >= 0 AND m.disk_read_iops >= 0 AND m.disk_write_iops >= 0
                   AND m.disk_latency_ms >= 0 AND m.load_1m >= 0 AND m.network_receive_bps >= 0
                   AND m.network_transmit_bps >= 0 AND m.network_latency_ms >= 0 AND m.airflow_cfm >= 0
                   AND m.power_consumption_watts >= 0 AND m.uptime_seconds >= 0 AND m.error_rate_per_minute >= 0
                   AND m.pue >= 1 AND m.temperature_celsius BETWEEN -50 AND 150) THEN 'OUT_OF_RANGE'
         WHEN server_key NOT IN (SELECT server_key FROM dc_servers WHERE server_key IS NOT NULL) THEN 'UNKNOWN_SERVER'
    END AS reason
  FROM h)
SELECT * FROM c WHERE reason IS NOT NULL
