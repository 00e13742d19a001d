WITH srv AS (SELECT sv.server_id, r.site_id, sv.monitoring_status
             FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id),
     vm AS (SELECT v.vm_id, srv.site_id, v.monitoring_status FROM dc_vms v JOIN srv ON srv.server_id = v.server_id),
     al AS (SELECT loc.site_id, count(*) AS open_alerts,
                   count(*) FILTER (WHERE a.severity = 'critical') AS critical_alerts
            FROM asset_alerts a JOIN {{asset_site}} loc
              ON loc.entity_type = a.entity_type AND loc.entity_id = a.entity_id
            WHERE a.status <> 'resolved' GROUP BY loc.site_id)
SELECT s.site_key, s.name, s.health_status,
       (SELECT count(*) FROM dc_racks r WHERE r.site_id = s.site_id) AS rack_count,
       (SELECT count(*) FROM srv WHERE srv.site_id = s.site_id) AS server_count,
       (SELECT count(*) FROM vm WHERE vm.site_id = s.site_id) AS vm_count,
       coalesce(al.open_alerts, 0) AS open_alerts, coalesce(al.critical_alerts, 0) AS critical_alerts,
       (SELECT count(*) FROM srv WHERE srv.site_id = s.site_id AND srv.monitoring_status <> 'monitored')
     + (SELECT count(*) FROM vm WHERE vm.site_id = s.site_id AND vm.monitoring_status <> 'monitored') AS unmonitored_assets,
       CASE WHEN s.facility_power_capacity_kw IS NULL OR s.facility_power_capacity_kw = 0 THEN NULL
            ELSE s.facility_power_used_kw / s.facility_power_capacity_kw * 100 END AS power_used_pct,
       s.pue
FROM dc_sites s LEFT JOIN al ON al.site_id = s.site_id
