WITH dev AS (SELECT device_key, coalesce(min(end_site) FILTER (WHERE role = 'source'),
                                        min(end_site) FILTER (WHERE role = 'target')) AS site_key
             FROM {{device_ends}} e GROUP BY device_key),
     srv AS {{server_site}},
     bb AS (SELECT DISTINCT link_key, site FROM (
              SELECT link_key, site_key AS site FROM net_links WHERE scope = 'inter_data_center'
              UNION ALL SELECT link_key, target_site_key FROM net_links WHERE scope = 'inter_data_center') x
            WHERE site IS NOT NULL)
SELECT s.site_key,
  (SELECT count(*) FROM dev WHERE dev.site_key = s.site_key AND dev.device_key LIKE '%-core-0%') AS core_switches,
  (SELECT count(*) FROM dev WHERE dev.site_key = s.site_key AND dev.device_key LIKE '%-acc-%') AS access_switches,
  (SELECT count(*) FROM srv WHERE srv.site_key = s.site_key) AS servers,
  (SELECT count(*) FROM dc_vms v JOIN srv ON srv.server_id = v.server_id WHERE srv.site_key = s.site_key) AS vms,
  (SELECT count(DISTINCT cluster_key) FROM k8s_pods p WHERE p.cluster_site_key = s.site_key) AS clusters,
  (SELECT count(DISTINCT node_name) FROM k8s_pods p WHERE p.cluster_site_key = s.site_key) AS nodes,
  (SELECT count(*) FROM k8s_pods p WHERE p.cluster_site_key = s.site_key) AS pods,
  (SELECT count(*) FROM app_catalog a WHERE list_contains(a.site_keys, s.site_key)) AS applications,
  (SELECT count(*) FROM bb WHERE bb.site = s.site_key) AS backbone_links,
  (SELECT count(*) FROM net_links l WHERE l.scope = 'server_access' AND l.status = 'up'
     AND l.site_key = s.site_key) AS attachments_up
FROM dc_sites s
