SELECT s.site_key, s.name, s.latitude, s.longitude, s.status,
       (SELECT count(*) FROM dc_racks r WHERE r.site_id = s.site_id) AS racks,
       (SELECT count(*) FROM dc_servers sv JOIN dc_racks r ON r.rack_id = sv.rack_id WHERE r.site_id = s.site_id) AS servers
FROM dc_sites s WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
