-- Rows kept and removed per cleaning stage, from raw readings to hourly rows.
WITH d AS (SELECT DISTINCT * FROM site_loads),
v AS (SELECT * FROM d WHERE consumption_mw IS NOT NULL AND NOT isnan(consumption_mw) AND consumption_mw >= 0 AND consumption_mw < 10),
t AS (SELECT * FROM v WHERE coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                                     try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) IS NOT NULL),
c AS (SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM site_loads) AS rows
      UNION ALL SELECT 2, 'deduplicated', (SELECT count(*) FROM d)
      UNION ALL SELECT 3, 'valid_value', (SELECT count(*) FROM v)
      UNION ALL SELECT 4, 'parsed_time', (SELECT count(*) FROM t)
      UNION ALL SELECT 5, 'hourly', (SELECT count(*) FROM {{silver_hourly}}))
SELECT stage_order::INTEGER AS stage_order, stage, rows::BIGINT AS rows,
       coalesce(lag(rows) OVER (ORDER BY stage_order) - rows, 0)::BIGINT AS removed,
       round(rows * 100.0 / first_value(rows) OVER (ORDER BY stage_order), 2)::DOUBLE AS kept_pct
FROM c
