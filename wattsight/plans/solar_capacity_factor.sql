-- Mean output of the last hour over the inverter's largest reported capacity.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
cap AS (SELECT device_id, max(cap) AS capacity_kw FROM e GROUP BY 1),
g AS (SELECT device_id, avg(power) AS avg_power_kw FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of GROUP BY 1)
SELECT g.device_id AS inverter_id, avg_power_kw, capacity_kw,
       CASE WHEN capacity_kw <> 0 THEN round(avg_power_kw / capacity_kw * 100, 1) END AS capacity_factor_pct
FROM g LEFT JOIN cap USING (device_id)
