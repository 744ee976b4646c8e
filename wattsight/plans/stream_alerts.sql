-- Alert rows per tumbling window: hot turbines, weak total solar output, acid digesters.
WITH w AS (SELECT device_id, to_timestamp(floor(epoch(event_ts) / 60) * 60)::TIMESTAMP AS ws, max(temp) AS v FROM {{wind_events}} GROUP BY 1, 2),
s AS (SELECT to_timestamp(floor(epoch(event_ts) / 120) * 120)::TIMESTAMP AS ws, sum(power) AS v FROM {{solar_events}} GROUP BY 1),
b AS (SELECT device_id, to_timestamp(floor(epoch(event_ts) / 120) * 120)::TIMESTAMP AS ws, avg(ph) AS v FROM {{biogas_events}} GROUP BY 1, 2)
SELECT 'TURBINE_OVERHEAT' AS rule, device_id, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, v AS value FROM w WHERE v > 95
UNION ALL SELECT 'SOLAR_LOW_OUTPUT', NULL, ws, ws + INTERVAL 2 MINUTES, v FROM s WHERE v < 1000
UNION ALL SELECT 'DIGESTER_ACID', device_id, ws, ws + INTERVAL 2 MINUTES, v FROM b WHERE v < 6.5
