WITH st AS (SELECT * FROM {{stored_samples}} x
            WHERE observed_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT observed_at, server_key, 'cpu_utilization_percent' AS metric, cpu_utilization_percent AS value FROM st
UNION ALL SELECT observed_at, server_key, 'memory_utilization_percent', memory_utilization_percent FROM st
UNION ALL SELECT observed_at, server_key, 'disk_utilization_percent', disk_utilization_percent FROM st
UNION ALL SELECT observed_at, server_key, 'network_latency_ms', network_latency_ms FROM st
UNION ALL SELECT observed_at, server_key, 'packet_loss_percent', packet_loss_percent FROM st
