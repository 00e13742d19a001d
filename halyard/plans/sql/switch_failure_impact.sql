WITH attached AS (
  SELECT source_device_key AS switch_key, server_id, status IN ('up', 'degraded') AS works FROM net_links
  WHERE scope = 'server_access' AND server_id IN (SELECT server_id FROM dc_servers)),
sole AS (SELECT server_id, min(switch_key) AS switch_key FROM attached WHERE works GROUP BY server_id HAVING count(DISTINCT switch_key) = 1),
cut_vms AS (SELECT vm_id, switch_key FROM dc_vms JOIN sole USING (server_id)),
pods AS (SELECT p.pod_uid, coalesce(s.switch_key, v.switch_key) AS switch_key FROM k8s_pods p
         LEFT JOIN sole s ON s.server_id = p.node_server_id LEFT JOIN cut_vms v ON v.vm_id = p.node_vm_id WHERE p.phase = 'Running'),
lost AS (SELECT target_key, min(switch_key) AS switch_key FROM {{workload_edges}} e JOIN pods ON pods.pod_uid = e.source_key
         WHERE relationship_type = 'serves' GROUP BY target_key HAVING count(DISTINCT switch_key) = 1 AND count(*) = count(switch_key))
SELECT switch_key, count(DISTINCT server_id) AS attached_servers,
       (SELECT count(*) FROM sole WHERE sole.switch_key = a.switch_key) AS isolated_servers,
       (SELECT count(*) FROM cut_vms WHERE cut_vms.switch_key = a.switch_key) AS isolated_vms,
       (SELECT count(*) FROM pods WHERE pods.switch_key = a.switch_key) AS isolated_pods,
       (SELECT count(*) FROM lost WHERE lost.switch_key = a.switch_key) AS applications_lost
FROM attached a GROUP BY switch_key
