-- Mean power and wind per turbine over the last 10 minutes, with its most frequent park.
WITH e AS {{wind_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
r AS (SELECT e.* FROM e, a WHERE event_ts > as_of - INTERVAL 10 MINUTES AND event_ts <= as_of),
pk AS (SELECT device_id, park FROM (SELECT device_id, park, row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, park) AS k
       FROM r WHERE park IS NOT NULL GROUP BY 1, 2) WHERE k = 1)
SELECT r.device_id AS turbine_id, any_value(pk.park) AS park, round(avg(power), 1) AS avg_power_kw, round(avg(wind), 1) AS avg_wind_ms,
       count(*)::BIGINT AS events
FROM r LEFT JOIN pk USING (device_id) GROUP BY r.device_id
