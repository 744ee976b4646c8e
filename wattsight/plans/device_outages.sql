-- Silences of more than ten minutes of any device, open ones up to the latest event of all hubs.
WITH e AS (SELECT 'wind' AS hub, device_id, event_ts FROM {{wind_events}} UNION ALL SELECT 'solar', device_id, event_ts FROM {{solar_events}}
           UNION ALL SELECT 'biogas', device_id, event_ts FROM {{biogas_events}} UNION ALL SELECT 'battery', device_id, event_ts FROM {{battery_events}}),
g AS (SELECT hub, device_id, event_ts AS silent_since, lead(event_ts) OVER (PARTITION BY hub, device_id ORDER BY event_ts) AS back_at,
             max(event_ts) OVER () AS latest FROM e)
SELECT hub, device_id, silent_since, back_at, epoch(coalesce(back_at, latest) - silent_since) / 60 AS outage_minutes FROM g
WHERE coalesce(back_at, latest) - silent_since > INTERVAL 10 MINUTES
