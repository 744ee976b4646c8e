-- Monthly energy and cost per site, beside the mean of the month's hourly prices.
WITH p AS (SELECT date_trunc('hour', price_ts::TIMESTAMP) AS h, avg(price_eur) AS p FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD') GROUP BY 1),
m AS (SELECT date_trunc('month', h)::DATE AS month, avg(p) AS mean_price FROM p GROUP BY 1),
s AS (SELECT site_id, date_trunc('month', hour_ts)::DATE AS month, sum(load_mw) AS energy, coalesce(sum(load_mw) FILTER (price_eur_mwh IS NOT NULL), 0) AS priced,
             coalesce(sum(load_mw * price_eur_mwh), 0) AS cost FROM {{silver_hourly}} GROUP BY 1, 2)
SELECT site_id, month, energy AS energy_mwh, priced AS priced_mwh, cost AS cost_eur, cost / nullif(priced, 0) AS paid_price_eur_mwh, mean_price AS market_price_eur_mwh
FROM s LEFT JOIN m USING (month)
