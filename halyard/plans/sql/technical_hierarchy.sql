SELECT s.site_key, s.health_status AS site_health, r.rack_id, r.rack_key, r.health_status AS rack_health,
       sv.server_key, sv.health_status AS server_health, v.vm_key, v.health_status AS vm_health
FROM dc_sites s
LEFT JOIN dc_racks r ON r.site_id = s.site_id
LEFT JOIN dc_servers sv ON sv.rack_id = r.rack_id
LEFT JOIN dc_vms v ON v.server_id = sv.server_id
