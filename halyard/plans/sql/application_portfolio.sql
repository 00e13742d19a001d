SELECT a.application_key, a.name, a.criticality,
       (SELECT count(DISTINCT c.component_key) FROM (SELECT unnest(a.components) AS c)) AS component_count,
       (SELECT string_agg(DISTINCT s.name, ', ' ORDER BY s.name) FROM dc_sites s
         WHERE list_contains(a.site_keys, s.site_key)) AS sites,
       a.owner_key
FROM app_catalog a WHERE len(a.site_keys) > 0
