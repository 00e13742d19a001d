-- Derived network edges, one row per (relationship_type, source_key, target_key).
WITH att AS (SELECT l.site_key, l.server_id, l.vlan_id, l.source_device_key, sv.server_key,
                    CASE sv.status WHEN 'failed' THEN 'down' WHEN 'maintenance' THEN 'maintenance'
                         WHEN 'active' THEN 'active' ELSE 'unknown' END AS srv_status
             FROM net_links l LEFT JOIN dc_servers sv ON sv.server_id = l.server_id
             WHERE l.scope = 'server_access'),
     sites AS (SELECT DISTINCT site_key FROM att WHERE site_key IS NOT NULL),
     cores AS (SELECT site_key, site_key || '-core-01' AS core FROM sites
               UNION ALL SELECT site_key, site_key || '-core-02' FROM sites),
     vlans AS (SELECT DISTINCT site_key, site_key || '-vlan-' || CAST(vlan_id AS VARCHAR) AS vlan_key
               FROM att WHERE vlan_id IS NOT NULL AND site_key IS NOT NULL),
     e AS (
       SELECT 'routes_to' AS relationship_type, site_key || '-core-rtr-01' AS source_key,
              site_key || '-edge-fw-01' AS target_key, site_key, 'active' AS status FROM sites
       UNION ALL SELECT 'protects', site_key || '-edge-fw-01', core, site_key, 'active' FROM cores
       UNION ALL SELECT 'carries', c.core, v.vlan_key, c.site_key, 'active' FROM cores c JOIN vlans v ON v.site_key = c.site_key
       UNION ALL SELECT 'provides_network', site_key || '-vlan-' || CAST(vlan_id AS VARCHAR), server_key, site_key, srv_status
                 FROM att WHERE vlan_id IS NOT NULL AND server_key IS NOT NULL
       UNION ALL SELECT 'connects_to', source_device_key, server_key, site_key, srv_status
                 FROM att WHERE source_device_key IS NOT NULL AND server_key IS NOT NULL)
SELECT relationship_type, source_key, target_key, min(site_key) AS site_key, min(status) AS status
FROM e GROUP BY relationship_type, source_key, target_key
