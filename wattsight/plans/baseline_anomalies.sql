-- Site hours far above or below the registered baseline.
WITH c AS (SELECT site_id, hour_ts, load_mw, baseline_mw, CASE WHEN baseline_mw <> 0 THEN load_mw / baseline_mw END AS ratio FROM {{hourly_site_context}})
SELECT *, CASE WHEN ratio > 1.5 THEN 'HIGH' WHEN ratio < 0.5 THEN 'LOW' ELSE 'NORMAL' END AS label FROM c
