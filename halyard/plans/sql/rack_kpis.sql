WITH ro AS (SELECT r.*, (SELECT count(*) FROM dc_servers sv WHERE sv.rack_id = r.rack_id) AS server_count,
             (SELECT count(*) FROM dc_vms v JOIN dc_servers sv ON sv.server_id = v.server_id
               WHERE sv.rack_id = r.rack_id) AS vm_count
            FROM dc_racks r),
     al AS (SELECT count(*) AS n FROM asset_alerts a JOIN {{asset_site}} loc
              ON loc.entity_type = a.entity_type AND loc.entity_id = a.entity_id
            WHERE a.status <> 'resolved' AND loc.rack_id IS NOT NULL)
SELECT count(*) AS racks, coalesce(sum(server_count), 0) AS servers, coalesce(sum(vm_count), 0) AS vms,
       (SELECT n FROM al) AS open_alerts,
       sum(used_rack_units) * 100.0 / nullif(sum(rack_units), 0) AS space_used_pct,
       sum(current_power_watts) FILTER (WHERE max_power_watts IS NOT NULL) * 100.0
         / nullif(sum(max_power_watts), 0) AS power_used_pct
FROM ro
