-- Derived workload edges, one row per (relationship_type, source_key, target_key).
WITH e AS (
  SELECT 'hosts' AS relationship_type, sv.server_key AS source_key, v.vm_key AS target_key,
         CASE WHEN v.status = 'failed' THEN 'down' WHEN v.status = 'stopped' THEN 'degraded' ELSE 'active' END AS status
  FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id
  UNION ALL
  SELECT 'hosts_node', coalesce(sv.server_key, v.vm_key), p.node_name,
         CASE WHEN p.node_status = 'ready' THEN 'active' ELSE 'degraded' END
  FROM k8s_pods p LEFT JOIN dc_servers sv ON sv.server_id = p.node_server_id
  LEFT JOIN dc_vms v ON p.node_server_id IS NULL AND v.vm_id = p.node_vm_id
  WHERE p.node_name IS NOT NULL AND (sv.server_key IS NOT NULL OR (p.node_server_id IS NULL AND v.vm_key IS NOT NULL))
  UNION ALL
  SELECT 'runs', p.node_name, p.pod_uid, CASE WHEN p.phase = 'Running' THEN 'active' ELSE 'degraded' END
  FROM k8s_pods p WHERE p.node_name IS NOT NULL
  UNION ALL
  SELECT 'serves', p.pod_uid, a.application_key, 'active'
  FROM k8s_pods p JOIN app_catalog a ON a.application_key = json_extract_string(p.labels, '$.app')
   AND list_contains(a.site_keys, p.cluster_site_key)
  UNION ALL
  SELECT 'supports', application_key, service_key, 'active' FROM app_catalog WHERE service_key IS NOT NULL)
SELECT relationship_type, source_key, target_key, CAST(NULL AS VARCHAR) AS site_key, min(status) AS status
FROM e GROUP BY relationship_type, source_key, target_key
