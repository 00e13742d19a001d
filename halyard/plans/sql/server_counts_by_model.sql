SELECT coalesce(nullif(trim(manufacturer), ''), 'Unknown') AS manufacturer,
       coalesce(nullif(trim(model), ''), 'Unknown') AS model, count(*) AS servers
FROM dc_servers GROUP BY 1, 2
