WITH cap AS {{server_capacity}}, l AS {{latest_samples}}, ss AS {{server_site}}
SELECT cap.server_key, ss.site_key, cap.ram_bytes, cap.local_storage_bytes,
       cap.ram_bytes - CAST(round(cap.ram_bytes * l.memory_utilization_percent / 100) AS BIGINT) AS free_memory_bytes,
       CASE WHEN cap.local_storage_bytes * l.disk_utilization_percent IS NOT NULL THEN greatest(0, cap.local_storage_bytes
         - CAST(round(cap.local_storage_bytes * l.disk_utilization_percent / 100) AS BIGINT)) END AS free_storage_bytes,
       cap.logical_processors * (100 - l.cpu_utilization_percent) / 100 AS idle_cores
FROM cap JOIN ss ON ss.server_id = cap.server_id LEFT JOIN l ON l.server_key = cap.server_key
