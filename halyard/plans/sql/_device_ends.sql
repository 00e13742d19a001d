-- Each link once per distinct device at its ends.
SELECT DISTINCT link_key, status, device_key, role, end_site, interface FROM (
  SELECT link_key, status, source_device_key AS device_key, 'source' AS role, site_key AS end_site,
         source_interface AS interface FROM net_links
  UNION ALL
  SELECT link_key, status, target_device_key, 'target', target_site_key, target_interface FROM net_links
) e WHERE device_key IS NOT NULL
