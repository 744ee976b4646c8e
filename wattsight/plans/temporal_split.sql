-- Usable hourly rows split into train and test at the distinct hour starting the last fifth.
WITH e AS {{silver_enriched}},
b AS (SELECT *, avg(CASE WHEN NOT is_weekend AND NOT in_maintenance THEN load_mw END) OVER (PARTITION BY site_id ORDER BY hour_ts
        RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS baseline_prev_mw FROM e),
u AS (SELECT site_id, hour_ts FROM b WHERE hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND temperature_c IS NOT NULL
        AND wind_speed_ms IS NOT NULL AND lag_24h_mw IS NOT NULL AND lag_168h_mw IS NOT NULL AND baseline_prev_mw IS NOT NULL
        AND price_eur_mwh IS NOT NULL),
h AS (SELECT hour_ts, row_number() OVER (ORDER BY hour_ts) - 1 AS i FROM (SELECT DISTINCT hour_ts FROM u)),
c AS (SELECT hour_ts AS cut_ts FROM h WHERE i = (SELECT (count(*) * 80) // 100 FROM h))
SELECT u.site_id, u.hour_ts, CASE WHEN u.hour_ts < c.cut_ts THEN 'train' ELSE 'test' END AS split, c.cut_ts FROM u, c
