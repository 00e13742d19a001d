-- Pods on VM nodes whose host server is attached on VLAN 120, with their path.
WITH up AS (SELECT DISTINCT d FROM (SELECT source_device_key AS d FROM net_links WHERE status = 'up'
                                    UNION ALL SELECT target_device_key FROM net_links WHERE status = 'up') x)
SELECT p.pod_uid, p.cluster_site_key AS site_key, p.cluster_site_key || '-core-rtr-01' AS router,
       p.cluster_site_key || '-edge-fw-01' AS firewall, p.cluster_site_key || '-core-01' AS l3_switch,
       CAST(120 AS INTEGER) AS vlan_id, sv.server_key, v.vm_key, p.node_name, a.application_key, a.service_key,
       CASE WHEN p.phase = 'Running' AND sv.status = 'active'
                 AND p.cluster_site_key || '-core-01' IN (SELECT d FROM up) THEN 'healthy' ELSE 'at_risk' END AS path_status,
       sv.server_id
FROM k8s_pods p JOIN dc_vms v ON v.vm_id = p.node_vm_id JOIN dc_servers sv ON sv.server_id = v.server_id
LEFT JOIN app_catalog a ON a.application_key = json_extract_string(p.labels, '$.app')
WHERE sv.server_id IN (SELECT server_id FROM net_links WHERE scope = 'server_access' AND vlan_id = 120)
