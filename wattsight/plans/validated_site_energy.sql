-- Daily energy per site: every quarter hour between a sensor's first and last, empty ones filled if the gap is below an hour.
WITH m AS {{measured_quarters}},
spans AS (SELECT site_id, sensor_id, min(slot_ts) AS a, max(slot_ts) AS b FROM m GROUP BY 1, 2),
slots AS (SELECT site_id, sensor_id, unnest(generate_series(a, b, INTERVAL 15 MINUTES)) AS slot_ts FROM spans),
f AS (SELECT s.*, load_mw, last_value(CASE WHEN load_mw IS NOT NULL THEN s.slot_ts END IGNORE NULLS) OVER up AS t0, last_value(load_mw IGNORE NULLS) OVER up AS v0,
             first_value(CASE WHEN load_mw IS NOT NULL THEN s.slot_ts END IGNORE NULLS) OVER down AS t1, first_value(load_mw IGNORE NULLS) OVER down AS v1
      FROM slots s LEFT JOIN m USING (site_id, sensor_id, slot_ts)
      WINDOW up AS (PARTITION BY site_id, sensor_id ORDER BY slot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             down AS (PARTITION BY site_id, sensor_id ORDER BY slot_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
v AS (SELECT site_id, slot_ts, load_mw, CASE WHEN load_mw IS NULL AND t1 - t0 <= INTERVAL 1 HOUR
             THEN v0 + (v1 - v0) * epoch(slot_ts - t0) / epoch(t1 - t0) END AS estimated FROM f),
n AS (SELECT site_id, count(DISTINCT sensor_id) AS sensors FROM m GROUP BY 1)
SELECT site_id, slot_ts::DATE AS date, coalesce(sum(load_mw) / 4, 0) AS measured_mwh, coalesce(sum(estimated) / 4, 0) AS estimated_mwh,
       coalesce(sum(load_mw) / 4, 0) + coalesce(sum(estimated) / 4, 0) AS energy_mwh, count(coalesce(load_mw, estimated)) / (96.0 * any_value(sensors)) * 100 AS completeness_pct
FROM v JOIN n USING (site_id) GROUP BY 1, 2 HAVING count(coalesce(load_mw, estimated)) > 0
