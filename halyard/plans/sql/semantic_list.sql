SELECT s.site_key, s.name AS site_name, r.rack_key, r.name AS rack_name, sv.server_key, sv.hostname, sv.health_status,
       sv.status
FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id LEFT JOIN dc_sites s ON s.site_id = r.site_id
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST, 7 NULLS LAST, 8 NULLS LAST
LIMIT 25
