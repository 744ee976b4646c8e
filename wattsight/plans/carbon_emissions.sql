-- Emissions and carbon cost per plant and day at that day's allowance price.
WITH h AS {{harmonize_production}},
p AS (SELECT price_ts::TIMESTAMP::DATE AS d, avg(price_eur) AS co2 FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'EUA') GROUP BY 1)
SELECT h.production_date, h.plant_id, h.source,
       CASE WHEN h.source IN ('solar', 'wind', 'hydro', 'biogas') THEN 'renewable' ELSE 'fossil' END AS category,
       h.production_kwh, h.production_kwh * h.emission_factor_kgco2_kwh AS emission_kg,
       h.production_kwh * h.emission_factor_kgco2_kwh / 1000 AS emission_t, p.co2 AS co2_price_eur_t,
       h.production_kwh * h.emission_factor_kgco2_kwh / 1000 * p.co2 AS carbon_cost_eur
FROM h LEFT JOIN p ON p.d = h.production_date
