SELECT service_key, max(service_name) AS service_name,
       (max({'rank': CASE service_criticality WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END,
            'name': service_criticality}) FILTER (WHERE service_criticality IS NOT NULL)).name AS service_criticality,
       max(service_tier) AS service_tier, count(DISTINCT application_key) AS applications,
       string_agg(DISTINCT owner_key, ', ' ORDER BY owner_key) AS owners
FROM app_catalog WHERE service_key IS NOT NULL GROUP BY service_key
