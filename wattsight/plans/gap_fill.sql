-- Quarter-hour slots per sensor; an isolated slot without a valid reading takes its neighbours' mean.
WITH r AS (SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                              try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS reading_ts FROM (SELECT DISTINCT * FROM site_loads)),
s AS (SELECT sensor_id, reading_ts, max(site_id) AS site_id,
             avg(CASE WHEN consumption_mw IS NOT NULL AND NOT isnan(consumption_mw) AND consumption_mw >= 0 AND consumption_mw < 10 THEN consumption_mw END) AS own
      FROM r WHERE reading_ts IS NOT NULL GROUP BY 1, 2)
SELECT s.sensor_id, s.site_id, s.reading_ts,
       CASE WHEN s.own IS NULL AND p.own IS NOT NULL AND n.own IS NOT NULL THEN (p.own + n.own) / 2 ELSE s.own END AS value_mw,
       s.own IS NULL AND p.own IS NOT NULL AND n.own IS NOT NULL AS filled
FROM s LEFT JOIN s p ON p.sensor_id = s.sensor_id AND p.reading_ts = s.reading_ts - INTERVAL 15 MINUTES
       LEFT JOIN s n ON n.sensor_id = s.sensor_id AND n.reading_ts = s.reading_ts + INTERVAL 15 MINUTES
