WITH active AS (SELECT site_key FROM dc_sites WHERE status = 'active'),
     served AS (SELECT site_a, site_b, count(DISTINCT provider) AS carriers FROM {{site_pairs}} p GROUP BY ALL)
SELECT a.site_key AS site_a, b.site_key AS site_b, coalesce(s.carriers, 0) AS carriers
FROM active a JOIN active b ON a.site_key < b.site_key
LEFT JOIN served s ON s.site_a = a.site_key AND s.site_b = b.site_key
WHERE coalesce(s.carriers, 0) < 2
