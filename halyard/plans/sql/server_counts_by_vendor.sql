SELECT coalesce(nullif(trim(manufacturer), ''), 'Unknown') AS manufacturer, count(*) AS servers
FROM dc_servers GROUP BY 1
