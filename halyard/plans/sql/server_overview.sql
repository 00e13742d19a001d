WITH latest AS {{latest_samples}},
     cap AS {{server_capacity}},
     open_a AS (SELECT entity_type, entity_id, count(*) AS n FROM asset_alerts
                WHERE status <> 'resolved' GROUP BY ALL)
SELECT sv.server_key, s.site_key, r.rack_key, sv.hostname, sv.status, cap.logical_processors, cap.ram_bytes,
       l.cpu_utilization_percent, l.memory_utilization_percent,
       (SELECT count(*) FROM dc_vms v WHERE v.server_id = sv.server_id) AS vm_count,
       coalesce((SELECT n FROM open_a WHERE entity_type = 'server' AND entity_id = sv.server_id), 0)
     + coalesce((SELECT sum(n) FROM open_a JOIN dc_vms v ON open_a.entity_type = 'vm' AND open_a.entity_id = v.vm_id
                  WHERE v.server_id = sv.server_id), 0) AS open_alerts,
       sv.owner_key, sv.warranty_expiry
FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id LEFT JOIN dc_sites s ON s.site_id = r.site_id
LEFT JOIN cap ON cap.server_id = sv.server_id LEFT JOIN latest l ON l.server_key = sv.server_key
