-- Daily energy, capacity of the sites present, load factor, price and sites per site type.
WITH e AS (SELECT *, hour_ts::DATE AS date FROM {{silver_enriched}} WHERE site_type IS NOT NULL),
cap AS (SELECT date, site_type, sum(c) AS capacity_sum_mw FROM (SELECT DISTINCT date, site_type, site_id, capacity_mw AS c FROM e) GROUP BY 1, 2)
SELECT e.date, e.site_type, sum(load_mw) AS energy_mwh, any_value(cap.capacity_sum_mw) AS capacity_sum_mw,
       CASE WHEN sum(capacity_mw) <> 0 THEN sum(load_mw) / sum(capacity_mw) END AS load_factor,
       avg(price_eur_mwh) AS avg_price_eur_mwh, count(DISTINCT site_id)::BIGINT AS sites
FROM e JOIN cap USING (date, site_type) GROUP BY e.date, e.site_type
