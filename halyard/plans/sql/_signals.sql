-- Alerts and anomalies placed at their asset's site.
SELECT s.site_key, a.opened_at AS signal_at, a.severity, a.status <> 'resolved' AS is_open,
       CASE a.entity_type WHEN 'site' THEN s.site_key WHEN 'rack' THEN CAST(loc.rack_id AS VARCHAR)
            WHEN 'server' THEN sv.server_key WHEN 'vm' THEN v.vm_key END AS asset_key
FROM asset_alerts a JOIN {{asset_site}} loc ON loc.entity_type = a.entity_type AND loc.entity_id = a.entity_id
JOIN dc_sites s ON s.site_id = loc.site_id
LEFT JOIN dc_servers sv ON sv.server_id = loc.server_id
LEFT JOIN dc_vms v ON a.entity_type = 'vm' AND v.vm_id = a.entity_id
UNION ALL
SELECT ss.site_key, an.observed_at, an.severity, false, an.server_key
FROM {{anomalies}} an JOIN {{server_site}} ss ON ss.server_key = an.server_key
WHERE ss.site_key IS NOT NULL
