WITH cap AS {{server_capacity}}
SELECT st.server_key, st.observed_at,
       CAST(round(coalesce(cap.ram_bytes, 0) * st.memory_utilization_percent / 100) AS BIGINT) AS memory_used_bytes,
       CAST(round(coalesce(cap.local_storage_bytes, 0) * st.disk_utilization_percent / 100) AS BIGINT) AS disk_used_bytes,
       greatest(0, coalesce(cap.local_storage_bytes, 0)
         - CAST(round(coalesce(cap.local_storage_bytes, 0) * st.disk_utilization_percent / 100) AS BIGINT)) AS storage_free_bytes,
       round(st.cpu_utilization_percent / 100 * coalesce(cap.logical_processors, 0), 2) AS load_1m
FROM {{stored_samples}} st LEFT JOIN cap ON cap.server_key = st.server_key
