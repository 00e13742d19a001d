SELECT s.site_key, count(*) AS value
FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id LEFT JOIN dc_sites s ON s.site_id = r.site_id
GROUP BY s.site_key ORDER BY value DESC, s.site_key ASC NULLS LAST
