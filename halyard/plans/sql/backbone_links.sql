SELECT l.link_key, l.site_key AS source_site_key, a.name AS source_site, l.target_site_key, b.name AS target_site,
       l.provider, l.circuit_id, l.bandwidth_bps / 1e9 AS bandwidth_gbps, l.status
FROM net_links l LEFT JOIN dc_sites a ON a.site_key = l.site_key LEFT JOIN dc_sites b ON b.site_key = l.target_site_key
WHERE l.scope = 'inter_data_center'
