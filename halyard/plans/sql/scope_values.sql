SELECT DISTINCT site_key AS value_key, name AS label FROM dc_sites WHERE site_key IS NOT NULL
