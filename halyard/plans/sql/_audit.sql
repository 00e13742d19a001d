-- The audit ledger: per message id, the first received body decides.
SELECT message_id, raw_id, CASE WHEN error_code IS NULL THEN 'published' ELSE 'rejected' END AS status, error_code,
       coalesce(topic, body_topic) AS topic, received_at,
       CASE WHEN error_code IS NULL THEN received_at END AS published_at, source_type,
       body_source_system AS source_system, body_asset_id AS asset_id, event_type, site_id, observed_at,
       is_simulated, payload
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, raw_id) AS rn FROM {{normalized}} n) t
WHERE rn = 1
