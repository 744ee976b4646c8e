-- Daily share of site demand covered by solar and wind production, and the deficit.
WITH p AS (SELECT production_date AS date, sum(production_kwh) AS solar_wind_kwh FROM {{harmonize_production}}
           WHERE source IN ('solar', 'wind') GROUP BY 1),
c AS (SELECT hour_ts::DATE AS date, sum(load_mw * 1000) AS demand_kwh FROM {{silver_hourly}} GROUP BY 1)
SELECT p.date, p.solar_wind_kwh, c.demand_kwh,
       CASE WHEN c.demand_kwh <> 0 THEN p.solar_wind_kwh / c.demand_kwh * 100 END AS coverage_pct,
       greatest(c.demand_kwh - p.solar_wind_kwh, 0) AS deficit_kwh
FROM p JOIN c ON p.date = c.date
