-- Server attachments of known servers, with the upstream devices that exist.
WITH dev AS (SELECT DISTINCT d FROM (SELECT source_device_key AS d FROM net_links
                                     UNION ALL SELECT target_device_key FROM net_links) x WHERE d IS NOT NULL)
SELECT l.link_key, sv.server_key, sv.hostname, l.site_key, r.rack_key, l.server_interface, l.mac_address,
       array_to_string(l.ip_addresses, ', ') AS ip_addresses, l.source_device_key AS switch_key,
       l.source_interface AS switch_interface, l.vlan_id, l.status, l.redundancy_role,
       (SELECT d FROM dev WHERE d = l.site_key || '-core-01') AS upstream_core_01,
       (SELECT d FROM dev WHERE d = l.site_key || '-core-02') AS upstream_core_02,
       (SELECT d FROM dev WHERE d = l.site_key || '-edge-fw-01') AS upstream_firewall,
       (SELECT d FROM dev WHERE d = l.site_key || '-core-rtr-01') AS upstream_router
FROM net_links l JOIN dc_servers sv ON sv.server_id = l.server_id LEFT JOIN dc_racks r ON r.rack_id = sv.rack_id
WHERE l.scope = 'server_access'
