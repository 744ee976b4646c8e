-- Headline measures at every grouping of date, region and site type.
WITH d AS (SELECT site_id, hour_ts::DATE AS date, sum(load_mw) AS mwh, max(load_mw) AS peak, avg(baseline_7d_mw) AS baseline, avg(price_eur_mwh) AS price,
                  max(max_price_eur_mwh) AS peak_price, count_if(is_anomaly) AS anomalies, count(*) AS hours FROM {{silver_enriched}} GROUP BY 1, 2),
g AS (SELECT site_id, hour_ts::DATE AS date, sum(gain_eur) AS gain FROM {{curtailment_opportunities}} GROUP BY 1, 2),
f AS (SELECT d.*, gain, region, site_type FROM d LEFT JOIN g USING (site_id, date) LEFT JOIN sites USING (site_id))
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(site_type) = 0 THEN 'site_type' END) AS grouped_by, date, region, site_type, count(DISTINCT site_id) AS sites,
       sum(mwh) AS total_mwh, max(peak) AS peak_load_mw, sum(mwh) / nullif(sum(baseline) * 24, 0) * 100 - 100 AS vs_baseline_pct,
       sum(anomalies)::BIGINT AS anomalies, sum(anomalies) * 100.0 / sum(hours) AS anomaly_rate_pct, coalesce(sum(gain), 0) AS gain_eur,
       avg(price) AS avg_price_eur_mwh, max(peak_price) AS peak_price_eur_mwh
FROM f GROUP BY CUBE (date, region, site_type)
