-- Turbine status over 30-minute windows starting on every 5-minute boundary.
WITH e AS {{wind_events}},
x AS (SELECT e.*, (to_timestamp(floor(epoch(event_ts) / 300) * 300 - k.range * 300))::TIMESTAMP AS window_start FROM e, range(6) k),
g AS (SELECT device_id, window_start, max(temp) AS max_temp_c, max(vib) AS max_vibration, count(*)::BIGINT AS events FROM x GROUP BY 1, 2)
SELECT device_id AS turbine_id, window_start, window_start + INTERVAL 30 MINUTES AS window_end, max_temp_c, max_vibration, events,
       CASE WHEN max_temp_c > 95 OR max_vibration > 8 THEN 'CRITICAL' WHEN max_temp_c > 85 OR max_vibration > 6 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM g
