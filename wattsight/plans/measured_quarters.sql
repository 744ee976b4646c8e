-- Mean valid load per site, sensor and quarter hour.
WITH r AS (SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                              try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS reading_ts FROM (SELECT DISTINCT * FROM site_loads))
SELECT site_id, sensor_id, time_bucket(INTERVAL 15 MINUTES, reading_ts) AS slot_ts, avg(consumption_mw) AS load_mw FROM r
WHERE reading_ts IS NOT NULL AND NOT isnan(consumption_mw) AND consumption_mw >= 0 AND consumption_mw < 10 GROUP BY 1, 2, 3
