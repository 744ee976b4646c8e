-- Meters far below their type's average daily consumption or with unstable voltage.
WITH r AS (SELECT d.*, m.client_type, m.substation_id FROM (SELECT DISTINCT * FROM meter_days) d JOIN meters m ON m.meter_id = d.meter_id),
per AS (SELECT meter_id, client_type, substation_id, round(avg(consumption_kwh), 2) AS avg_daily_kwh,
               round(stddev_samp(consumption_kwh), 2) AS stddev_daily_kwh, count(*)::BIGINT AS readings,
               round(stddev_samp(voltage_avg_v), 2) AS stddev_voltage FROM r GROUP BY 1, 2, 3),
t AS (SELECT client_type, round(avg(avg_daily_kwh), 2) AS type_avg_kwh FROM per WHERE avg_daily_kwh > 0 GROUP BY 1),
j AS (SELECT per.*, t.type_avg_kwh, CASE WHEN t.type_avg_kwh <> 0 THEN per.avg_daily_kwh / t.type_avg_kwh END AS ratio
      FROM per LEFT JOIN t USING (client_type))
SELECT meter_id, client_type, substation_id, avg_daily_kwh, stddev_daily_kwh, readings, stddev_voltage, type_avg_kwh,
       round(ratio * 100, 1) AS pct_of_normal,
       CASE WHEN avg_daily_kwh = 0 THEN 'ZERO_CONSUMPTION' WHEN ratio < 0.20 THEN 'CRITICAL_LOW'
            WHEN ratio < 0.40 THEN 'SUSPICIOUS_LOW' ELSE 'VOLTAGE_ANOMALY' END AS flag
FROM j WHERE coalesce(avg_daily_kwh = 0, false) OR coalesce(ratio < 0.40, false) OR coalesce(stddev_voltage > 5, false)
