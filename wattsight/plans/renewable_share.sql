-- Renewable share of production per month.
SELECT year(production_date)::INTEGER AS year, month(production_date)::INTEGER AS month, sum(production_kwh) AS total_kwh,
       sum(CASE WHEN source IN ('solar', 'wind', 'hydro', 'biogas') THEN production_kwh ELSE 0 END) AS renewable_kwh,
       round(CASE WHEN sum(production_kwh) <> 0 THEN
         sum(CASE WHEN source IN ('solar', 'wind', 'hydro', 'biogas') THEN production_kwh ELSE 0 END) / sum(production_kwh) * 100 END, 2) AS renewable_pct
FROM {{harmonize_production}} GROUP BY 1, 2
