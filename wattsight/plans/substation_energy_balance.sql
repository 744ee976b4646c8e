-- Energy injected, delivered and metered per substation and month.
WITH d AS (SELECT DISTINCT * FROM substation_days),
b AS (SELECT substation_id, date_trunc('month', reading_date)::DATE AS month, sum(energy_injected_kwh) AS i, sum(energy_delivered_kwh) AS o FROM d GROUP BY 1, 2),
m AS (SELECT substation_id, date_trunc('month', reading_date)::DATE AS month, sum(consumption_kwh) AS k, count(DISTINCT meter_id) AS n
      FROM (SELECT DISTINCT * FROM meter_days) JOIN meters USING (meter_id)
      WHERE consumption_kwh >= 0 AND NOT isnan(consumption_kwh) AND (substation_id, reading_date) IN (SELECT (substation_id, reading_date) FROM d) GROUP BY 1, 2)
SELECT substation_id, month, i AS injected_kwh, o AS delivered_kwh, coalesce(k, 0) AS metered_kwh, coalesce(n, 0) AS meters,
       i - o AS line_loss_kwh, o - coalesce(k, 0) AS unmetered_kwh, (i - coalesce(k, 0)) / nullif(i, 0) * 100 AS unbilled_pct
FROM b LEFT JOIN m USING (substation_id, month)
