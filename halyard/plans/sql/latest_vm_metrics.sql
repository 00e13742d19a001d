WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vm_key ORDER BY observed_at DESC, message_id DESC) AS rn
                          FROM {{vm_samples}} s
                          WHERE observed_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00') t
           WHERE rn = 1)
SELECT n.vm_key, n.observed_at, n.cpu_utilization_percent, n.memory_utilization_percent, n.available, sv.server_key, s.site_key
FROM n LEFT JOIN dc_vms v ON v.vm_key = n.vm_key LEFT JOIN dc_servers sv ON sv.server_id = v.server_id
LEFT JOIN dc_racks r ON r.rack_id = sv.rack_id LEFT JOIN dc_sites s ON s.site_id = r.site_id
