WITH RECURSIVE placed_racks AS (
  SELECT r.rack_id, s.site_id FROM dc_racks r LEFT JOIN dc_sites s ON s.site_id = r.site_id),
placed_servers AS (
  SELECT v.server_id, r.rack_id, r.site_id FROM dc_servers v LEFT JOIN placed_racks r ON r.rack_id = v.rack_id),
placed_vms AS (
  SELECT m.vm_id, s.server_id, s.rack_id, s.site_id FROM dc_vms m LEFT JOIN placed_servers s ON s.server_id = m.server_id),
above AS (
  SELECT 'rack' AS entity_type, rack_id AS entity_id, 1 AS level, 'site' AS above_type, site_id AS above_id FROM placed_racks
  UNION ALL SELECT 'server', server_id, 1, 'rack', rack_id FROM placed_servers
  UNION ALL SELECT 'server', server_id, 2, 'site', site_id FROM placed_servers
  UNION ALL SELECT 'vm', vm_id, 1, 'server', server_id FROM placed_vms
  UNION ALL SELECT 'vm', vm_id, 2, 'rack', rack_id FROM placed_vms
  UNION ALL SELECT 'vm', vm_id, 3, 'site', site_id FROM placed_vms),
ranked AS (SELECT *, CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 WHEN 'info' THEN 2 ELSE 3 END AS rank FROM asset_alerts),
links AS (
  SELECT b.alert_id, arg_min(a.alert_id, (u.level, a.opened_at, a.alert_id)) AS suppressed_by
  FROM ranked b JOIN above u ON u.entity_type = b.entity_type AND u.entity_id = b.entity_id
  JOIN ranked a ON a.entity_type = u.above_type AND a.entity_id = u.above_id AND a.opened_at <= b.opened_at
               AND (a.resolved_at IS NULL OR a.resolved_at > b.opened_at) AND a.rank <= b.rank
  GROUP BY b.alert_id),
roots AS (
  SELECT alert_id, alert_id AS root FROM asset_alerts WHERE alert_id NOT IN (SELECT alert_id FROM links)
  UNION ALL SELECT l.alert_id, r.root FROM links l JOIN roots r ON r.alert_id = l.suppressed_by)
SELECT a.alert_id, a.entity_type, a.severity, l.suppressed_by, r.root AS root_alert_id,
       (SELECT count(*) FROM roots o WHERE o.root = a.alert_id AND o.alert_id <> a.alert_id) AS suppressed_alerts
FROM asset_alerts a LEFT JOIN links l USING (alert_id) JOIN roots r USING (alert_id)
