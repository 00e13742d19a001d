WITH t AS {{incident_signals}},
     reach AS {{reach}},
     assets AS (SELECT site_key, started_at, asset_key, count(*) AS evidence, min(signal_at) AS first_at
                FROM t WHERE asset_key IS NOT NULL GROUP BY ALL),
     sized AS (SELECT *, count(*) OVER (PARTITION BY site_key, started_at) AS n FROM assets),
     ex AS (SELECT a.site_key, a.started_at, a.asset_key, count(DISTINCT b.asset_key) AS explained
            FROM assets a JOIN reach r ON r.origin = a.asset_key
            JOIN assets b ON b.site_key = a.site_key AND b.started_at = a.started_at AND b.asset_key = r.node
            WHERE b.asset_key <> a.asset_key GROUP BY ALL)
SELECT s.site_key, s.started_at, s.asset_key,
       CAST(row_number() OVER (PARTITION BY s.site_key, s.started_at
                               ORDER BY coalesce(ex.explained, 0) DESC, s.first_at, s.asset_key) AS INTEGER) AS rank,
       coalesce(ex.explained, 0) AS explained,
       CASE WHEN s.n > 1 THEN coalesce(ex.explained, 0) / (s.n - 1) END AS confidence, s.evidence
FROM sized s LEFT JOIN ex ON ex.site_key = s.site_key AND ex.started_at = s.started_at AND ex.asset_key = s.asset_key
