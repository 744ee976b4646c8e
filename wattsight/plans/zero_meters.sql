-- Meters whose quarter total is exactly zero, per client type, over all meters of the type.
WITH per AS (SELECT meter_id, count(consumption_kwh) AS n, sum(consumption_kwh) AS s FROM (SELECT DISTINCT * FROM meter_days) GROUP BY 1)
SELECT m.client_type, count(*)::BIGINT AS total_meters, count_if(per.n > 0 AND per.s = 0)::BIGINT AS zero_meters,
       round(count_if(per.n > 0 AND per.s = 0) * 100.0 / count(*), 2)::DOUBLE AS zero_pct
FROM meters m LEFT JOIN per ON per.meter_id = m.meter_id GROUP BY 1
