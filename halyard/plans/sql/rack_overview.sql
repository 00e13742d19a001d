WITH al AS (SELECT loc.rack_id, count(*) AS open_alerts
            FROM asset_alerts a JOIN {{asset_site}} loc
              ON loc.entity_type = a.entity_type AND loc.entity_id = a.entity_id
            WHERE a.status <> 'resolved' AND loc.rack_id IS NOT NULL GROUP BY loc.rack_id)
SELECT r.rack_id, s.site_key, s.name AS site_name, r.room_key, r.row_key, r.rack_key, r.rack_units,
       r.used_rack_units,
       (SELECT count(*) FROM dc_servers sv WHERE sv.rack_id = r.rack_id) AS server_count,
       (SELECT count(*) FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id
         WHERE sv.rack_id = r.rack_id) AS vm_count,
       coalesce(al.open_alerts, 0) AS open_alerts
FROM dc_racks r LEFT JOIN dc_sites s ON s.site_id = r.site_id LEFT JOIN al ON al.rack_id = r.rack_id
