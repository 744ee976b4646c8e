-- Per day, sensors whose file landed in time, late or not at all.
WITH f AS (SELECT source_file, max(sensor_id) AS sensor_id, strptime(regexp_extract(source_file, '([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS file_date,
                  min(ingested_at)::TIMESTAMP AS arrived_at FROM site_loads GROUP BY 1),
days AS (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM f),
s AS (SELECT DISTINCT sensor_id FROM f),
st AS (SELECT d.file_date, s.sensor_id, bool_and(arrived_at > f.file_date + INTERVAL 2 DAY) AS late
       FROM days d CROSS JOIN s LEFT JOIN f ON f.file_date = d.file_date AND f.sensor_id = s.sensor_id GROUP BY 1, 2)
SELECT file_date, count(*) AS expected, count_if(late = false)::BIGINT AS on_time, count_if(late)::BIGINT AS late, count_if(late IS NULL)::BIGINT AS missing,
       count_if(late = false) / count(*) * 100 AS completeness_pct, CASE WHEN count_if(late = false) = count(*) THEN 'OK' ELSE 'INCOMPLETE' END AS status,
       coalesce(list(sensor_id ORDER BY sensor_id) FILTER (late IS NULL OR late), []) AS overdue_sensors
FROM st GROUP BY 1
