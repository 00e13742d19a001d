-- Racked servers with their rack's site.
SELECT sv.server_id, sv.server_key, sv.rack_id, rs.site_id, rs.site_key, rs.rack_key
FROM dc_servers sv JOIN {{rack_site}} rs ON rs.rack_id = sv.rack_id
