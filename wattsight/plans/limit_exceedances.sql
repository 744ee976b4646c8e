-- Readings over hard limits in each hub's recent window.
WITH w AS {{wind_events}}, b AS {{biogas_events}},
wa AS (SELECT max(event_ts) AS as_of FROM w), ba AS (SELECT max(event_ts) AS as_of FROM b),
wr AS (SELECT w.* FROM w, wa WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of),
br AS (SELECT b.* FROM b, ba WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of)
SELECT 'GENERATOR_TEMP' AS limit_name, device_id, event_ts, temp AS value, 95.0 AS limit_value FROM wr WHERE temp > 95
UNION ALL SELECT 'VIBRATION', device_id, event_ts, vib, 8.0 FROM wr WHERE vib > 8
UNION ALL SELECT 'H2S', device_id, event_ts, h2s, 500.0 FROM br WHERE h2s > 500
