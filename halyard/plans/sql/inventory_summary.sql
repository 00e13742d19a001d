SELECT 'sites' AS entity_type, (SELECT count(*) FROM dc_sites) AS row_count
UNION ALL SELECT 'racks', (SELECT count(*) FROM dc_racks)
UNION ALL SELECT 'servers', (SELECT count(*) FROM dc_servers)
UNION ALL SELECT 'server_parts', (SELECT count(*) FROM server_parts)
UNION ALL SELECT 'virtual_machines', (SELECT count(*) FROM dc_vms)
UNION ALL SELECT 'k8s_clusters', (SELECT count(DISTINCT cluster_key) FROM k8s_pods)
UNION ALL SELECT 'k8s_pods', (SELECT count(*) FROM k8s_pods)
UNION ALL SELECT 'network_links', (SELECT count(*) FROM net_links)
UNION ALL SELECT 'applications', (SELECT count(*) FROM app_catalog)
UNION ALL SELECT 'business_services', (SELECT count(DISTINCT service_key) FROM app_catalog)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM asset_alerts)
UNION ALL SELECT 'open_alerts', (SELECT count(*) FROM asset_alerts WHERE status <> 'resolved')
