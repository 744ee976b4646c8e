-- Output drops over 30 % on inverters under good sun and pH drops over 0.3 on digesters.
WITH s AS (SELECT 'solar' AS hub, device_id, event_ts, power AS value FROM {{solar_events}} WHERE irr > 200 AND power IS NOT NULL),
b AS (SELECT 'biogas' AS hub, device_id, event_ts, ph AS value FROM {{biogas_events}} WHERE ph IS NOT NULL),
u AS (SELECT * FROM s UNION ALL SELECT * FROM b),
l AS (SELECT *, lag(value) OVER (PARTITION BY hub, device_id ORDER BY event_ts, value) AS previous_value FROM u),
d AS (SELECT *, CASE WHEN hub = 'solar' THEN CASE WHEN previous_value > 0 THEN round((previous_value - value) / previous_value * 100, 1) END
                     ELSE round(previous_value - value, 3) END AS "drop" FROM l)
SELECT hub, device_id, event_ts, previous_value, value, "drop" FROM d
WHERE (hub = 'solar' AND "drop" > 30) OR (hub = 'biogas' AND "drop" > 0.3)
