SELECT (SELECT count(*) FROM dc_sites) AS sites, (SELECT count(*) FROM dc_racks r
          WHERE r.site_id IN (SELECT site_id FROM dc_sites)) AS racks,
       (SELECT sum(facility_power_capacity_kw) FROM dc_sites) AS power_capacity_kw,
       (SELECT sum(facility_power_used_kw) FROM dc_sites) AS power_used_kw,
       (SELECT avg(pue) FROM dc_sites) AS mean_pue,
       (SELECT count(*) FROM net_links WHERE scope = 'inter_data_center' AND status <> 'up') AS backbone_not_up
