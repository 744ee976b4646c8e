-- Output percentiles per inverter under good sun over the last hour.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
r AS (SELECT device_id, power AS v FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of AND irr > 200 AND power IS NOT NULL),
c AS (SELECT device_id, v, count(*) AS n FROM r GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY device_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn,
               sum(n) OVER (PARTITION BY device_id) AS tn FROM c),
p AS (SELECT device_id, min(v) FILTER (WHERE cn * 10 >= tn) AS p10, min(v) FILTER (WHERE cn * 10 >= tn * 5) AS p50,
             min(v) FILTER (WHERE cn * 10 >= tn * 9) AS p90 FROM cum GROUP BY 1)
SELECT p.device_id AS inverter_id, p10 AS p10_kw, p50 AS p50_kw, p90 AS p90_kw, p90 - p10 AS spread_kw,
       round(avg(r.v), 1) AS avg_kw, count(*)::BIGINT AS events
FROM p JOIN r USING (device_id) GROUP BY p.device_id, p10, p50, p90
