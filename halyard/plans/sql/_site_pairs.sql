SELECT least(site_key, target_site_key) AS site_a, greatest(site_key, target_site_key) AS site_b, provider, status, link_key
FROM net_links WHERE scope = 'inter_data_center' AND site_key IS NOT NULL AND target_site_key IS NOT NULL
 AND site_key <> target_site_key
