SELECT s.site_key, concat_ws(', ', s.city, s.country) AS location, coalesce(s.tier, 'Not classified') AS tier,
       CAST(len(s.room_keys) AS INTEGER) AS rooms,
       (SELECT count(*) FROM dc_racks r WHERE r.site_id = s.site_id) AS racks,
       s.facility_power_capacity_kw / 1000 AS power_mw, s.cooling_capacity_kw / 1000 AS cooling_mw,
       CASE WHEN s.facility_power_capacity_kw IS NULL OR s.facility_power_capacity_kw = 0 THEN NULL
            ELSE round(s.facility_power_used_kw / s.facility_power_capacity_kw * 100, 1) END AS load_pct,
       (SELECT count(*) FROM net_links l WHERE l.scope = 'inter_data_center'
          AND (l.site_key = s.site_key OR l.target_site_key = s.site_key)) AS backbone_links
FROM dc_sites s
