-- Every device seen per hub: last message, events of the last 10 minutes against the expected rate.
WITH e AS (SELECT 'wind' AS hub, device_id, event_ts FROM {{wind_events}} UNION ALL SELECT 'solar', device_id, event_ts FROM {{solar_events}}
           UNION ALL SELECT 'biogas', device_id, event_ts FROM {{biogas_events}} UNION ALL SELECT 'battery', device_id, event_ts FROM {{battery_events}}),
a AS (SELECT hub, max(event_ts) AS as_of FROM e GROUP BY 1),
g AS (SELECT e.hub, device_id, max(event_ts) AS last_seen,
             count_if(event_ts > as_of - INTERVAL 10 MINUTES AND event_ts <= as_of)::BIGINT AS recent_events FROM e JOIN a USING (hub) GROUP BY 1, 2)
SELECT hub, device_id, last_seen, recent_events, (CASE WHEN hub = 'battery' THEN 10 ELSE 120 END)::BIGINT AS expected_events,
       round(recent_events * 100.0 / CASE WHEN hub = 'battery' THEN 10 ELSE 120 END, 1)::DOUBLE AS volume_pct, recent_events = 0 AS silent
FROM g
