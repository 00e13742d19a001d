WITH c AS (
  SELECT 'dc_sites' AS table_name, count(*) AS row_count FROM dc_sites
  UNION ALL SELECT 'app_catalog', count(*) FROM app_catalog
  UNION ALL SELECT 'dc_racks', count(*) FROM dc_racks
  UNION ALL SELECT 'dc_servers', count(*) FROM dc_servers
  UNION ALL SELECT 'server_parts', count(*) FROM server_parts
  UNION ALL SELECT 'dc_vms', count(*) FROM dc_vms
  UNION ALL SELECT 'k8s_pods', count(*) FROM k8s_pods
  UNION ALL SELECT 'net_links', count(*) FROM net_links
  UNION ALL SELECT 'asset_alerts', count(*) FROM asset_alerts)
SELECT * FROM c UNION ALL SELECT 'TOTAL', sum(row_count) FROM c
