-- Unbroken runs of readings outside the limits, per device and measure.
WITH l AS (SELECT * FROM (VALUES ('wind', 'GeneratorTempC', NULL, 95.0), ('wind', 'VibrationMmS', NULL, 8.0), ('solar', 'PanelTempC', NULL, 75.0),
                          ('biogas', 'DigesteurTempC', 35.0, 42.0), ('biogas', 'pH', 6.5, 7.8), ('biogas', 'H2SPpm', NULL, 500.0),
                          ('biogas', 'MethanePct', 50.0, NULL)) AS v(hub, measure, low, high)),
r AS (SELECT 'wind' AS hub, device_id, event_ts, 'GeneratorTempC' AS measure, temp AS v FROM {{wind_events}} UNION ALL
      SELECT 'wind', device_id, event_ts, 'VibrationMmS', vib FROM {{wind_events}} UNION ALL
      SELECT 'solar', device_id, event_ts, 'PanelTempC', panel FROM {{solar_events}} UNION ALL
      SELECT 'biogas', device_id, event_ts, 'DigesteurTempC', temp FROM {{biogas_events}} UNION ALL
      SELECT 'biogas', device_id, event_ts, 'pH', ph FROM {{biogas_events}} UNION ALL
      SELECT 'biogas', device_id, event_ts, 'H2SPpm', h2s FROM {{biogas_events}} UNION ALL
      SELECT 'biogas', device_id, event_ts, 'MethanePct', ch4 FROM {{biogas_events}}),
p AS (SELECT hub, device_id, measure, event_ts, bool_or(coalesce(v < low OR v > high, v < low, v > high, false)) AS out,
             max(CASE WHEN v < low THEN low - v WHEN v > high THEN v - high END) AS excess
      FROM r JOIN l USING (hub, measure) WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4),
g AS (SELECT *, row_number() OVER (PARTITION BY hub, device_id, measure ORDER BY event_ts)
                - row_number() OVER (PARTITION BY hub, device_id, measure, out ORDER BY event_ts) AS run FROM p)
SELECT hub, device_id, measure, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS readings, max(excess) AS max_excess
FROM g WHERE out GROUP BY hub, device_id, measure, run
