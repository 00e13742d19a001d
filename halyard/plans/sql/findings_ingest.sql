SELECT message_id, event_type,
       CASE WHEN reason IS NULL THEN 'stored' ELSE 'rejected' END AS outcome, reason
FROM (SELECT message_id, event_type,
             CASE WHEN event_type IS NULL OR event_type NOT IN ('anomaly.detected', 'forecast.prediction',
                                                                 'incident.correlated', 'rca.completed')
                  THEN 'UNSUPPORTED_EVENT_TYPE'
                  WHEN event_type IN ('anomaly.detected', 'forecast.prediction') AND trim(coalesce(f_metric, '')) = ''
                  THEN 'MISSING_FIELD'
                  WHEN event_type = 'incident.correlated' AND trim(coalesce(f_incident, '')) = '' THEN 'MISSING_FIELD'
                  WHEN event_type = 'rca.completed' AND (trim(coalesce(f_incident, '')) = ''
                                                         OR trim(coalesce(f_cause, '')) = '') THEN 'MISSING_FIELD'
             END AS reason
      FROM {{findings}} f WHERE topic IN ('anomalies.events', 'ai.findings', 'rca.events')) t
