-- Daily energy from readings on time and from all readings.
WITH r AS (SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                              try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS ts
           FROM (SELECT DISTINCT * FROM site_loads) WHERE consumption_mw >= 0 AND consumption_mw < 10 AND NOT isnan(consumption_mw)),
v AS (SELECT *, date_trunc('hour', ts) AS h, ingested_at::TIMESTAMP > ts::DATE + INTERVAL 2 DAYS AS late FROM r WHERE ts IS NOT NULL),
s AS (SELECT site_id, h, sensor_id, avg(consumption_mw) AS f, avg(consumption_mw) FILTER (NOT late) AS p FROM v GROUP BY 1, 2, 3),
d AS (SELECT site_id, h::DATE AS date, sum(p) AS p, count(DISTINCT h) FILTER (p IS NOT NULL) AS pn, sum(f) AS f, count(DISTINCT h) AS n FROM s GROUP BY 1, 2),
l AS (SELECT site_id, h::DATE AS date, count(DISTINCT source_file) AS files FROM v WHERE late GROUP BY 1, 2)
SELECT site_id, date, p AS published_mwh, pn AS published_hours, f AS final_mwh, n AS final_hours, coalesce(files, 0) AS late_files, coalesce(files, 0) > 0 AS restated
FROM d LEFT JOIN l USING (site_id, date)
