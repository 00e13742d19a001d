SELECT (SELECT count(*) FROM dc_sites) AS sites, (SELECT count(*) FROM dc_racks) AS racks,
       (SELECT count(*) FROM dc_servers) AS servers, (SELECT count(*) FROM dc_vms) AS vms,
       (SELECT count(*) FROM asset_alerts WHERE status <> 'resolved') AS open_alerts,
       (SELECT count(*) FROM dc_servers WHERE monitoring_status <> 'monitored')
     + (SELECT count(*) FROM dc_vms WHERE monitoring_status <> 'monitored') AS unmonitored_assets,
       (SELECT count(*) FROM k8s_pods) AS pods,
       (SELECT count(DISTINCT application_key) FROM app_catalog) AS applications
