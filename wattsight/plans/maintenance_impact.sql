-- Load in and out of maintenance against the baseline, with energy and estimated loss.
SELECT site_id, in_maintenance, count(*)::BIGINT AS hours, avg(load_mw) AS avg_load_mw,
       avg(baseline_7d_mw) AS avg_baseline_mw,
       CASE WHEN avg(baseline_7d_mw) <> 0 THEN (avg(load_mw) - avg(baseline_7d_mw)) / avg(baseline_7d_mw) * 100 END AS deviation_pct,
       sum(load_mw) AS energy_mwh, (avg(baseline_7d_mw) - avg(load_mw)) * count(*) AS loss_mwh
FROM {{silver_enriched}} GROUP BY site_id, in_maintenance
