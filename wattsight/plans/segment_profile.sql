-- Consumption profile per client type and month: meters, mean, discrete percentiles, stddev.
WITH r AS (SELECT m.client_type, month(d.reading_date)::INTEGER AS month, d.meter_id, d.consumption_kwh AS v
           FROM (SELECT DISTINCT * FROM meter_days) d JOIN meters m ON m.meter_id = d.meter_id WHERE d.consumption_kwh > 0),
c AS (SELECT client_type, month, v, count(*) AS n FROM r GROUP BY 1, 2, 3),
cum AS (SELECT *, sum(n) OVER (PARTITION BY client_type, month ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn,
               sum(n) OVER (PARTITION BY client_type, month) AS tn FROM c),
p AS (SELECT client_type, month, min(v) FILTER (WHERE cn * 10 >= tn * 1) AS p10, min(v) FILTER (WHERE cn * 10 >= tn * 5) AS p50,
             min(v) FILTER (WHERE cn * 10 >= tn * 9) AS p90 FROM cum GROUP BY 1, 2),
g AS (SELECT client_type, month, count(DISTINCT meter_id)::BIGINT AS meters, avg(v) AS a, stddev_samp(v) AS s FROM r GROUP BY 1, 2)
SELECT g.client_type, g.month, g.meters, round(g.a, 2) AS avg_kwh, round(p.p10, 2) AS p10_kwh, round(p.p50, 2) AS p50_kwh,
       round(p.p90, 2) AS p90_kwh, round(g.s, 2) AS stddev_kwh
FROM g JOIN p USING (client_type, month)
