-- Load and weather per site and temperature band, with the gap to the site's mean of bands.
WITH b AS (
  SELECT *, CASE WHEN temperature_c < 5 THEN 'below_5' WHEN temperature_c < 10 THEN '5_to_10'
                 WHEN temperature_c < 15 THEN '10_to_15' WHEN temperature_c < 20 THEN '15_to_20' ELSE 'above_20' END AS band
  FROM {{silver_enriched}} WHERE temperature_c IS NOT NULL),
g AS (
  SELECT site_id, band, count(*)::BIGINT AS hours, avg(load_mw) AS avg_load_mw, avg(temperature_c) AS avg_temperature_c,
         avg(humidity_pct) AS avg_humidity_pct, avg(wind_speed_ms) AS avg_wind_speed_ms
  FROM b GROUP BY 1, 2)
SELECT *, avg_load_mw - avg(avg_load_mw) OVER (PARTITION BY site_id) AS delta_vs_site_mw FROM g
