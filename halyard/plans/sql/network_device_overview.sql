SELECT device_key,
       coalesce(min(end_site) FILTER (WHERE role = 'source'), min(end_site) FILTER (WHERE role = 'target')) AS site_key,
       count(DISTINCT interface) AS interface_count,
       count(DISTINCT link_key) AS link_count,
       count(DISTINCT link_key) FILTER (WHERE status <> 'up') AS links_not_up
FROM {{device_ends}} e GROUP BY device_key
