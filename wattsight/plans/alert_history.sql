-- Logged alerts, and the latest anomaly per device and label of each hub's last hour.
WITH past AS (SELECT DISTINCT ON (alert_id) * FROM past_alerts),
e AS (SELECT 'solar' AS hub, device_id, event_ts, anomaly FROM {{solar_events}} UNION ALL SELECT 'biogas', device_id, event_ts, anomaly FROM {{biogas_events}}),
a AS (SELECT hub, max(event_ts) AS as_of FROM e GROUP BY 1)
SELECT device_id, alert_type, alert_at::TIMESTAMP AS alert_at, CASE WHEN resolved_at IS NULL THEN 'OPEN' ELSE 'RESOLVED' END AS status,
       resolved_at::TIMESTAMP AS resolved_at, resolution FROM past
UNION ALL SELECT device_id, anomaly, max(event_ts), 'PENDING', NULL, NULL FROM e JOIN a USING (hub)
WHERE event_ts > as_of - INTERVAL 1 HOUR AND anomaly <> 'None' GROUP BY device_id, anomaly
