-- Daily plant production against daily site consumption.
WITH p AS (SELECT production_date AS date, sum(production_kwh) AS production_kwh FROM {{harmonize_production}} GROUP BY 1),
c AS (SELECT hour_ts::DATE AS date, sum(load_mw * 1000) AS consumption_kwh, count(DISTINCT site_id)::BIGINT AS sites FROM {{silver_hourly}} GROUP BY 1)
SELECT coalesce(p.date, c.date) AS date, p.production_kwh, c.consumption_kwh, c.sites,
       CASE WHEN c.consumption_kwh <> 0 THEN p.production_kwh / c.consumption_kwh END AS ratio
FROM p FULL OUTER JOIN c ON p.date = c.date
