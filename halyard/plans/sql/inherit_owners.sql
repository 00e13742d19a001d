SELECT 'vm' AS entity_type, v.vm_key AS entity_key,
       coalesce(nullif(trim(v.owner_key), ''), nullif(trim(sv.owner_key), '')) AS owner_key
FROM dc_vms v LEFT JOIN dc_servers sv ON sv.server_id = v.server_id
UNION ALL SELECT 'site', site_key, coalesce(nullif(trim(owner_key), ''), 'platform-ops') FROM dc_sites
UNION ALL SELECT 'application', application_key, coalesce(nullif(trim(owner_key), ''), 'platform-ops') FROM app_catalog
