SELECT count(DISTINCT application_key) AS applications,
       (SELECT count(DISTINCT c.component_key) FROM (SELECT unnest(components) AS c FROM app_catalog)) AS components,
       count(DISTINCT application_key) FILTER (WHERE criticality = 'critical') AS critical,
       count(DISTINCT application_key) FILTER (WHERE status <> 'active') AS not_active,
       (SELECT count(DISTINCT s) FROM (SELECT unnest(site_keys) AS s FROM app_catalog)) AS sites,
       count(DISTINCT service_key) AS business_services
FROM app_catalog
