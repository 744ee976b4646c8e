-- Year-to-date emissions against the yearly cap of 5,000,000 t, per day.
WITH d AS (SELECT production_date, sum(emission_t) AS day_t FROM {{carbon_emissions}} GROUP BY 1),
y AS (SELECT *, sum(day_t) OVER (PARTITION BY year(production_date) ORDER BY production_date) AS ytd_t FROM d)
SELECT production_date, day_t, ytd_t, (ytd_t / 5000000.0 - 1) * 100 AS gap_pct, (ytd_t / 5000000.0 - 1) * 100 <= 0 AS compliant FROM y
