-- Under good sun in the last hour: the five weakest outputs and each inverter's peak reading.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT e.* FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of AND irr > 200 AND power IS NOT NULL),
low AS (SELECT 'LOWEST' AS kind, (row_number() OVER (ORDER BY power, device_id, event_ts))::INTEGER AS rank, * FROM g),
peak AS (SELECT 'PEAK' AS kind, 1 AS rank, *, row_number() OVER (PARTITION BY device_id ORDER BY power DESC, event_ts) AS k FROM g)
SELECT kind, rank, device_id AS inverter_id, event_ts, power AS power_kw, irr AS irradiance, anomaly FROM low WHERE rank <= 5
UNION ALL SELECT kind, rank, device_id, event_ts, power, irr, anomaly FROM peak WHERE k = 1
