SELECT (SELECT count(*) FROM dc_sites) AS sites, (SELECT count(*) FROM dc_sites WHERE status = 'active') AS active_sites,
       (SELECT count(*) FROM dc_racks) AS racks, count(*) AS servers,
       count(*) FILTER (WHERE status = 'active') AS active_servers,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance_servers,
       count(*) FILTER (WHERE status = 'failed') AS failed_servers,
       count(*) FILTER (WHERE health_status = 'healthy') AS healthy_servers,
       count(*) FILTER (WHERE health_status = 'warning') AS warning_servers,
       count(*) FILTER (WHERE health_status = 'critical') AS critical_servers,
       (SELECT count(*) FROM dc_vms) AS vms, (SELECT count(*) FROM dc_vms WHERE status = 'running') AS running_vms,
       (SELECT count(*) FROM dc_vms WHERE status = 'stopped') AS stopped_vms,
       (SELECT count(*) FROM dc_vms WHERE health_status = 'critical') AS critical_vms,
       (SELECT count(*) FROM asset_alerts WHERE status <> 'resolved') AS open_alerts,
       (SELECT count(*) FROM asset_alerts WHERE status <> 'resolved' AND severity = 'critical') AS critical_alerts,
       (SELECT count(*) FROM asset_alerts WHERE status <> 'resolved' AND severity = 'warning') AS warning_alerts,
       (SELECT count(*) FROM asset_alerts WHERE status = 'acknowledged') AS acknowledged_alerts,
       (SELECT count(*) FROM asset_alerts WHERE status = 'resolved') AS resolved_alerts,
       (SELECT count(*) FROM asset_alerts WHERE entity_type = 'site'
          AND opened_at BETWEEN TIMESTAMPTZ '2026-06-30 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00') AS security_events,
       (SELECT count(*) FROM asset_alerts WHERE status = 'open' AND severity = 'warning') AS predicted_issues,
       (SELECT count(*) FROM asset_alerts WHERE status = 'open' AND metric_name IS NOT NULL) AS detected_anomalies,
       (SELECT sum(used_rack_units) * 100.0 / nullif(sum(rack_units), 0) FROM dc_racks) AS rack_space_used_pct,
       (SELECT sum(current_power_watts) FILTER (WHERE max_power_watts IS NOT NULL) * 100.0 / nullif(sum(max_power_watts), 0)
          FROM dc_racks) AS rack_power_used_pct,
       round(count(*) FILTER (WHERE health_status = 'healthy') * 100.0 / nullif(count(*), 0), 1) AS healthy_server_pct
FROM dc_servers
