WITH messages AS (
  SELECT server_key AS asset_key, event_id AS sample, NULL AS event, observed_at, source, site_key AS site FROM host_samples
  UNION ALL
  SELECT asset_id, NULL, message_id, observed_at, source_system, site_id FROM {{normalized}} n WHERE error_code IS NULL),
known AS (
  SELECT site_key AS k FROM dc_sites UNION SELECT server_key FROM dc_servers UNION SELECT vm_key FROM dc_vms
  UNION SELECT application_key FROM app_catalog UNION SELECT cluster_key FROM k8s_pods UNION SELECT pod_uid FROM k8s_pods
  UNION SELECT name FROM k8s_pods UNION SELECT source_device_key FROM net_links UNION SELECT target_device_key FROM net_links)
SELECT asset_key, count(DISTINCT sample) AS samples, count(DISTINCT event) AS events,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       coalesce(list(DISTINCT source ORDER BY source) FILTER (source IS NOT NULL), []) AS sources,
       coalesce(list(DISTINCT site ORDER BY site) FILTER (site IS NOT NULL), []) AS sites
FROM messages
WHERE trim(asset_key, E' \t\r\n') <> '' AND NOT EXISTS (SELECT 1 FROM known WHERE k = asset_key)
GROUP BY asset_key
