WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vm_key ORDER BY observed_at DESC, message_id DESC) AS rn
                          FROM {{vm_samples}} s) t WHERE rn = 1)
SELECT v.vm_key,
       CASE WHEN n.vm_key IS NULL THEN v.status WHEN n.available THEN 'running' ELSE 'stopped' END AS status,
       CASE WHEN n.vm_key IS NULL THEN v.health_status WHEN n.available THEN 'healthy' ELSE 'critical' END AS health_status,
       CASE WHEN n.vm_key IS NULL THEN v.cpu_utilization_pct ELSE n.cpu_utilization_percent END AS cpu_utilization_pct,
       CASE WHEN n.vm_key IS NULL THEN v.memory_utilization_pct ELSE n.memory_utilization_percent END AS memory_utilization_pct,
       CASE WHEN n.vm_key IS NULL THEN v.uptime_pct ELSE n.uptime_percent END AS uptime_pct,
       CASE WHEN n.vm_key IS NULL THEN v.last_seen_at ELSE n.observed_at END AS last_seen_at
FROM dc_vms v LEFT JOIN n ON n.vm_key = v.vm_key
