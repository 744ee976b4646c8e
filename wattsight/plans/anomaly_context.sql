-- Hourly anomalies with their likely cause, first match.
SELECT site_id, hour_ts, load_mw, baseline_7d_mw, z_score, abs(z_score) AS abs_z,
       CASE WHEN in_maintenance THEN 'MAINTENANCE' WHEN is_weekend THEN 'WEEKEND'
            WHEN load_mw > 2 * baseline_7d_mw THEN 'SPIKE' WHEN load_mw < 0.5 * baseline_7d_mw THEN 'DROP'
            ELSE 'UNKNOWN' END AS cause
FROM {{silver_enriched}} WHERE is_anomaly
