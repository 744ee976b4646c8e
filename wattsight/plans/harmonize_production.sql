-- Plant production with trimmed lower-case sources, kWh units, invalid and repeated rows removed.
SELECT DISTINCT production_date, plant_id, lower(trim(source)) AS source,
       CASE WHEN unit = 'MWh' THEN production * 1000 ELSE production END AS production_kwh,
       installed_capacity_kwh, production_cost_eur, emission_factor_kgco2_kwh
FROM energy_production WHERE production IS NOT NULL AND production <> -999 AND production >= 0
