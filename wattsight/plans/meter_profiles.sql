-- Per-meter statistics with the mean deviation from the median of its peer group.
WITH r AS (SELECT d.*, m.client_type, m.substation_id, m.contract_power_kva, month(d.reading_date) AS month,
                  dayofweek(d.reading_date) IN (0, 6) AS weekend
           FROM (SELECT DISTINCT * FROM meter_days) d JOIN meters m ON m.meter_id = d.meter_id),
c AS (SELECT client_type, month, weekend, consumption_kwh AS v, count(*) AS n FROM r WHERE consumption_kwh IS NOT NULL AND NOT isnan(consumption_kwh) GROUP BY 1, 2, 3, 4),
cum AS (SELECT *, sum(n) OVER (PARTITION BY client_type, month, weekend ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn,
               sum(n) OVER (PARTITION BY client_type, month, weekend) AS tn FROM c),
ref AS (SELECT client_type, month, weekend, min(v) FILTER (WHERE cn * 2 >= tn) AS ref_kwh FROM cum GROUP BY 1, 2, 3),
x AS (SELECT r.*, ref.ref_kwh, CASE WHEN ref.ref_kwh > 0 THEN round((r.consumption_kwh - ref.ref_kwh) / ref.ref_kwh * 100, 2) END AS dev
      FROM r LEFT JOIN ref USING (client_type, month, weekend))
SELECT meter_id, client_type, substation_id, contract_power_kva, round(sum(consumption_kwh::DECIMAL(20, 6))::DOUBLE / count(consumption_kwh), 2) AS avg_consumption_kwh,
       round(sum(ref_kwh::DECIMAL(20, 6))::DOUBLE / count(ref_kwh), 2) AS avg_expected_kwh, round(sum(dev::DECIMAL(20, 6))::DOUBLE / count(dev), 2) AS avg_deviation_pct,
       round(stddev_samp(consumption_kwh), 2) AS stddev_consumption, round(sum(voltage_avg_v::DECIMAL(20, 6))::DOUBLE / count(voltage_avg_v), 1) AS avg_voltage,
       round(stddev_samp(voltage_avg_v), 2) AS stddev_voltage, round(sum(max_power_kw::DECIMAL(20, 6))::DOUBLE / count(max_power_kw), 2) AS avg_max_power_kw,
       round(sum(reactive_power_kvar::DECIMAL(20, 6))::DOUBLE / count(reactive_power_kvar), 2) AS avg_reactive_kvar, count(*)::BIGINT AS readings,
       count_if(consumption_kwh = 0)::BIGINT AS zero_days
FROM x GROUP BY 1, 2, 3, 4
