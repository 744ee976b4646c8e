-- Mean output of the last hour against the registered nominal power.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT device_id, avg(power) AS avg_power_kw, count(*) AS events FROM e, a WHERE event_ts > as_of - INTERVAL 1 HOUR GROUP BY 1)
SELECT device_id AS digester_id, avg_power_kw, rated_power_kw AS nominal_power_kw, round(avg_power_kw / rated_power_kw * 100, 1) AS capacity_factor_pct, events
FROM g LEFT JOIN {{device_register}} USING (device_id)
