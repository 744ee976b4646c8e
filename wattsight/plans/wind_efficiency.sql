-- Per turbine and 5-minute bin over the last 30 minutes: power over the cube of wind speed.
WITH e AS {{wind_events}}, a AS (SELECT max(event_ts) AS as_of FROM e)
SELECT device_id AS turbine_id, to_timestamp(floor(epoch(event_ts) / 300) * 300)::TIMESTAMP AS bin_start,
       avg(power) AS avg_power_kw, avg(wind) AS avg_wind_ms, avg(power) / pow(avg(wind), 3) * 1000 AS efficiency_index, count(*)::BIGINT AS events
FROM e, a WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of AND wind BETWEEN 4 AND 20 GROUP BY 1, 2
