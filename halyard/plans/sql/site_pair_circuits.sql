SELECT site_a, site_b, count(*) AS links, coalesce(string_agg(DISTINCT provider, ', ' ORDER BY provider), '') AS carriers,
       bool_or(status <> 'up') AS any_not_up
FROM {{site_pairs}} p GROUP BY site_a, site_b
