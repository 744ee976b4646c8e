-- Turbine health over the last 30 minutes of the wind feed.
WITH e AS {{wind_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT device_id, max(temp) AS max_temp_c, max(vib) AS max_vibration, avg(power) AS avg_power_kw
      FROM e, a WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of GROUP BY 1),
s AS (SELECT *, CASE WHEN max_temp_c > 95 OR max_vibration > 8 THEN 'CRITICAL' WHEN max_temp_c > 85 OR max_vibration > 6 THEN 'WARNING' ELSE 'NORMAL' END AS status FROM g)
SELECT device_id AS turbine_id, max_temp_c, max_vibration, avg_power_kw, status,
       (CASE status WHEN 'CRITICAL' THEN 1 WHEN 'WARNING' THEN 2 ELSE 3 END)::INTEGER AS severity_order FROM s
