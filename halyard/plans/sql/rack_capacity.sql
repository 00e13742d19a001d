SELECT rack_id, rack_key, site_key, CAST(rack_units - used_rack_units AS INTEGER) AS free_units,
       CASE WHEN rack_units IS NULL OR rack_units = 0 THEN NULL
            ELSE round(used_rack_units * 100.0 / rack_units, 1) END AS space_used_pct,
       current_power_watts / 1000.0 AS power_kw,
       CASE WHEN max_power_watts IS NULL OR max_power_watts = 0 THEN NULL
            ELSE round(current_power_watts * 100.0 / max_power_watts, 1) END AS power_used_pct
FROM dc_racks
