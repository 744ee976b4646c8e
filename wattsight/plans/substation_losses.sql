-- Loss and load statistics per substation, risk level and yearly loss cost.
WITH g AS (SELECT substation_id, round(avg(loss_pct), 2) AS avg_loss_pct, round(max(loss_pct), 2) AS max_loss_pct,
                  round(avg(max_load_pct), 1) AS avg_load_pct, round(max(max_load_pct), 1) AS max_load_pct,
                  round(avg(voltage_deviation_pct), 2) AS avg_voltage_dev, round(avg(energy_injected_kwh), 0) AS avg_energy_injected,
                  round(sum(loss_kwh), 0) AS total_loss_kwh, count(*)::BIGINT AS readings
           FROM (SELECT DISTINCT * FROM substation_days) GROUP BY 1)
SELECT g.substation_id, s.region, s.city, s.capacity_kva, s.install_year, avg_loss_pct, max_loss_pct, avg_load_pct, g.max_load_pct,
       avg_voltage_dev, avg_energy_injected, total_loss_kwh, readings,
       CASE WHEN avg_loss_pct > 15 THEN 'CRITICAL' WHEN avg_loss_pct > 10 THEN 'HIGH' WHEN avg_load_pct > 90 THEN 'OVERLOADED' ELSE 'NORMAL' END AS risk_level,
       round(total_loss_kwh * 4 * 0.15, 0) AS annual_loss_eur
FROM g JOIN substations s ON s.substation_id = g.substation_id
