WITH st AS {{stored_samples}}, au AS {{audit}}, vs AS {{vm_samples}}
SELECT sv.server_key,
       (SELECT max(observed_at) FROM st WHERE st.server_key = sv.server_key) AS last_sample_at,
       (SELECT count(*) FROM au WHERE au.status = 'published' AND au.asset_id = sv.server_key
          AND au.received_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00') AS events,
       (SELECT max(received_at) FROM au WHERE au.status = 'published' AND au.asset_id = sv.server_key
          AND au.received_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
         AS last_received_at,
       (SELECT count(*) FROM dc_vms v WHERE v.server_id = sv.server_id) AS vms,
       (SELECT count(*) FROM dc_vms v WHERE v.server_id = sv.server_id AND v.vm_key IN (
          SELECT vm_key FROM vs WHERE observed_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                                      AND TIMESTAMPTZ '2026-07-01 00:00:00+00')) AS vms_with_telemetry
FROM dc_servers sv
