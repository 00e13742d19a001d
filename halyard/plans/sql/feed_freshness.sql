WITH au AS (SELECT * FROM {{audit}} a WHERE status = 'published' AND asset_id IN (SELECT server_key FROM dc_servers)),
     last AS (SELECT asset_id, max(received_at) AS last FROM au GROUP BY asset_id)
SELECT (SELECT count(*) FROM dc_servers) AS servers,
       (SELECT count(*) FROM au WHERE received_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                                   AND TIMESTAMPTZ '2026-07-01 00:00:00+00') AS events,
       (SELECT count(*) FROM last WHERE last BETWEEN TIMESTAMPTZ '2026-06-30 23:40:00+00'
                                                 AND TIMESTAMPTZ '2026-07-01 00:00:00+00') AS heard_recently,
       (SELECT count(DISTINCT vm_key) FROM {{vm_samples}} v WHERE observed_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                                                 AND TIMESTAMPTZ '2026-07-01 00:00:00+00') AS vms_reporting
