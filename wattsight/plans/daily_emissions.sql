-- Daily production, emissions and carbon cost per category.
SELECT production_date, category, sum(production_kwh) AS production_kwh, sum(emission_t) AS emission_t,
       sum(carbon_cost_eur) AS carbon_cost_eur, count(DISTINCT plant_id)::BIGINT AS plants, max(co2_price_eur_t) AS co2_price_eur_t
FROM {{carbon_emissions}} GROUP BY 1, 2
