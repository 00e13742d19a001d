WITH srv AS {{server_site}},
     pairs AS (SELECT DISTINCT site_a, site_b FROM {{site_pairs}} p
               WHERE site_a IN (SELECT site_key FROM dc_sites) AND site_b IN (SELECT site_key FROM dc_sites))
SELECT s.site_key, s.health_status,
       (SELECT count(*) FROM srv WHERE srv.site_key = s.site_key) AS servers,
       (SELECT count(*) FROM dc_vms v JOIN srv ON srv.server_id = v.server_id WHERE srv.site_key = s.site_key) AS vms,
       (SELECT count(*) FROM k8s_pods p WHERE p.cluster_site_key = s.site_key) AS pods,
       (SELECT count(*) FROM pairs WHERE pairs.site_a = s.site_key OR pairs.site_b = s.site_key) AS degree
FROM dc_sites s
