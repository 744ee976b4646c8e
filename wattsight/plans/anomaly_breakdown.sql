-- Anomaly counts per hub, device and label over each hub's last hour.
WITH e AS (SELECT 'solar' AS hub, device_id, event_ts, anomaly FROM {{solar_events}}
           UNION ALL SELECT 'biogas', device_id, event_ts, anomaly FROM {{biogas_events}}),
a AS (SELECT hub, max(event_ts) AS as_of FROM e GROUP BY 1),
r AS (SELECT e.* FROM e JOIN a USING (hub) WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of),
t AS (SELECT hub, device_id, count(*) AS n FROM r GROUP BY 1, 2)
SELECT r.hub, r.device_id, anomaly, count(*)::BIGINT AS anomalies, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       round(count(*) * 100.0 / any_value(t.n), 2)::DOUBLE AS share_pct
FROM r JOIN t USING (hub, device_id) WHERE anomaly IS NOT NULL AND anomaly <> 'None' GROUP BY 1, 2, 3
