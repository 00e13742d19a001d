WITH latest AS {{latest_samples}},
     so AS (SELECT sv.server_id, sv.monitoring_status, l.cpu_utilization_percent, l.memory_utilization_percent,
              (SELECT count(*) FROM dc_vms v WHERE v.server_id = sv.server_id) AS vm_count
            FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id
            LEFT JOIN latest l ON l.server_key = sv.server_key),
     al AS (SELECT count(*) AS n FROM asset_alerts a
            WHERE a.status <> 'resolved' AND (
              (a.entity_type = 'server' AND a.entity_id IN (SELECT server_id FROM so))
              OR (a.entity_type = 'vm' AND a.entity_id IN (SELECT vm_id FROM dc_vms WHERE server_id IN (SELECT server_id FROM so)))))
SELECT count(*) AS servers, coalesce(sum(vm_count), 0) AS vms, avg(cpu_utilization_percent) AS mean_cpu,
       avg(memory_utilization_percent) AS mean_memory, (SELECT n FROM al) AS open_alerts,
       count(*) FILTER (WHERE monitoring_status <> 'monitored') AS unmonitored
FROM so
