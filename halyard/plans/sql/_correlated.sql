SELECT site_key, started_at, max(signal_at) AS ended_at, count(*) AS signal_count,
       CASE min(CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 WHEN 'info' THEN 2 ELSE 3 END)
            WHEN 0 THEN 'critical' WHEN 1 THEN 'warning' ELSE 'info' END AS worst_severity,
       CASE WHEN bool_or(is_open) THEN 'open' ELSE 'resolved' END AS status
FROM {{incident_signals}} t GROUP BY site_key, started_at
