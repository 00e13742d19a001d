WITH e AS (SELECT * FROM {{network_edges}} n UNION ALL SELECT * FROM {{workload_edges}} w)
SELECT e.relationship_type, e.source_key, e.target_key, e.status, e.site_key, s.name AS site_name
FROM e LEFT JOIN dc_sites s ON s.site_key = e.site_key
