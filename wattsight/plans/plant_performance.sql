-- Monthly performance per plant from the unified production rows.
SELECT plant_id, source, date_trunc('month', production_date)::DATE AS month, sum(production_kwh) AS production_kwh,
       sum(production_kwh) / nullif(sum(installed_capacity_kwh), 0) * 100 AS capacity_factor_pct,
       count(DISTINCT production_date) FILTER (production_kwh > 0) AS productive_days,
       count(DISTINCT production_date) FILTER (production_kwh > 0) / day(last_day(min(production_date))) * 100 AS availability_pct,
       sum(production_cost_eur) / nullif(sum(production_kwh) FILTER (production_cost_eur IS NOT NULL) / 1000, 0) AS cost_eur_mwh,
       sum(production_kwh * emission_factor_kgco2_kwh) / nullif(sum(production_kwh), 0) AS intensity_kg_kwh
FROM {{harmonize_production}} GROUP BY 1, 2, 3
