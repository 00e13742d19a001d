SELECT origin AS asset_key, node AS service_key, CAST(hops AS INTEGER) AS hops
FROM {{reach}} r WHERE node IN (SELECT service_key FROM app_catalog WHERE service_key IS NOT NULL)
