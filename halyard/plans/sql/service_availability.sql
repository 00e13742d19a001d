WITH held AS (
  SELECT server_key, available,
         epoch_us(least(held_until, TIMESTAMPTZ '2026-07-01 00:00:00+00')) - epoch_us(greatest(observed_at, TIMESTAMPTZ '2026-06-01 00:00:00+00')) AS us
  FROM {{held_samples}} h),
per_server AS (SELECT server_key, sum(us) / 3.6e9 AS observed, sum(us) FILTER (WHERE NOT available) / 3.6e9 AS down
               FROM held WHERE us > 0 GROUP BY server_key)
SELECT *, CASE WHEN observed_hours > 0 THEN 100 * (observed_hours - down_hours) / observed_hours END AS availability_percent
FROM (SELECT CASE WHEN trim(coalesce(business_service, '')) = '' THEN 'Unknown' ELSE trim(business_service) END AS business_service,
             count(*) AS servers, coalesce(sum(observed), 0) AS observed_hours, coalesce(sum(down), 0) AS down_hours
      FROM dc_servers LEFT JOIN per_server USING (server_key) GROUP BY 1) t
