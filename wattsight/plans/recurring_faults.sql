-- Resolved alerts whose anomaly came back after the latest repair.
WITH a AS (SELECT DISTINCT * FROM past_alerts WHERE resolved_at IS NOT NULL AND resolution IS NOT NULL),
n AS (SELECT *, count(*) OVER (PARTITION BY device_id, alert_type) AS resolved_alerts,
             row_number() OVER (PARTITION BY device_id, alert_type ORDER BY resolved_at DESC, alert_id DESC) AS k FROM a),
e AS (SELECT device_id, event_ts, anomaly FROM {{solar_events}} UNION ALL SELECT device_id, event_ts, anomaly FROM {{biogas_events}})
SELECT n.device_id, alert_type, resolved_alerts, resolved_at::TIMESTAMP AS last_resolved_at, resolution AS last_resolution,
       count(*) AS recurrences, min(event_ts) AS back_since
FROM n JOIN e ON e.device_id = n.device_id AND e.anomaly = n.alert_type AND e.event_ts > n.resolved_at::TIMESTAMP
WHERE k = 1 GROUP BY ALL
