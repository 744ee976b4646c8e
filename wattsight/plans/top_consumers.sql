-- Sites ranked by mean hourly load, overall and within their type.
WITH per AS (
  SELECT site_id, site_type, count(*)::BIGINT AS hours, avg(load_mw) AS avg_load_mw,
         avg(baseline_7d_mw) AS avg_baseline_mw, count_if(is_anomaly)::BIGINT AS anomalies
  FROM {{silver_enriched}} GROUP BY site_id, site_type)
SELECT site_id, site_type, hours, avg_load_mw, avg_baseline_mw,
       CASE WHEN avg_baseline_mw <> 0 THEN avg_load_mw / avg_baseline_mw END AS baseline_ratio,
       anomalies, anomalies * 100.0 / hours AS anomaly_rate_pct,
       (rank() OVER (ORDER BY avg_load_mw DESC))::INTEGER AS rank_overall,
       (rank() OVER (PARTITION BY site_type ORDER BY avg_load_mw DESC))::INTEGER AS rank_in_type
FROM per
