-- Racks with the site their site_id names.
SELECT r.rack_id, r.site_id, s.site_key, s.name AS site_name, r.room_key, r.row_key, r.rack_key
FROM dc_racks r LEFT JOIN dc_sites s ON s.site_id = r.site_id
