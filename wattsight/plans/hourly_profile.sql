-- Load statistics by site type, hour of day and weekend, with the gap to the type's profile.
WITH g AS (
  SELECT site_type, hour_of_day, is_weekend, avg(load_mw) AS avg_load_mw, stddev_samp(load_mw) AS stddev_load_mw,
         min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw, count(*)::BIGINT AS hours
  FROM {{silver_enriched}} WHERE site_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN avg_load_mw <> 0 THEN stddev_load_mw / avg_load_mw END AS cv,
       avg_load_mw - avg(avg_load_mw) OVER (PARTITION BY site_type) AS delta_vs_type_mw
FROM g
