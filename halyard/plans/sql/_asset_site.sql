-- Every site, rack, server and VM with the site and rack it sits under.
SELECT 'site' AS entity_type, site_id AS entity_id, site_id, CAST(NULL AS BIGINT) AS rack_id, CAST(NULL AS BIGINT) AS server_id FROM dc_sites
UNION ALL SELECT 'rack', rack_id, site_id, rack_id, NULL FROM dc_racks
UNION ALL SELECT 'server', sv.server_id, r.site_id, sv.rack_id, sv.server_id
          FROM dc_servers sv LEFT JOIN dc_racks r ON r.rack_id = sv.rack_id
UNION ALL SELECT 'vm', v.vm_id, r.site_id, sv.rack_id, sv.server_id
          FROM dc_vms v LEFT JOIN dc_servers sv ON sv.server_id = v.server_id
          LEFT JOIN dc_racks r ON r.rack_id = sv.rack_id
