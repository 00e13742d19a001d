SELECT 'site' AS asset_type, site_key AS asset_key, name, status, CAST(NULL AS VARCHAR) AS parent
FROM dc_sites WHERE contains(lower(site_key), '01') OR contains(lower(name), '01')
UNION ALL
SELECT 'rack', CAST(r.rack_id AS VARCHAR), r.name, r.status, s.site_key
FROM dc_racks r LEFT JOIN dc_sites s ON s.site_id = r.site_id
WHERE contains(lower(r.rack_key), '01') OR contains(lower(r.name), '01')
UNION ALL
SELECT 'server', sv.server_key, sv.hostname, sv.status, s.site_key
FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id LEFT JOIN dc_sites s ON s.site_id = r.site_id
WHERE contains(lower(sv.server_key), '01') OR contains(lower(sv.hostname), '01')
UNION ALL
SELECT 'vm', v.vm_key, v.name, v.status, sv.server_key
FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id JOIN dc_racks r ON r.rack_id = sv.rack_id
WHERE contains(lower(v.vm_key), '01') OR contains(lower(v.name), '01')
UNION ALL
SELECT 'application', application_key, name, status, NULL
FROM app_catalog WHERE contains(lower(application_key), '01') OR contains(lower(name), '01')
