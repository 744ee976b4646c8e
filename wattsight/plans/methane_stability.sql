-- Methane percentiles per digester over the last hour.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
r AS (SELECT device_id, ch4 AS v FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of AND ch4 IS NOT NULL),
c AS (SELECT device_id, v, count(*) AS n FROM r GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER (PARTITION BY device_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn,
               sum(n) OVER (PARTITION BY device_id) AS tn FROM c),
p AS (SELECT device_id, round(min(v) FILTER (WHERE cn * 100 >= tn * 5), 1) AS p05, round(min(v) FILTER (WHERE cn * 100 >= tn * 25), 1) AS p25,
             round(min(v) FILTER (WHERE cn * 100 >= tn * 50), 1) AS p50, round(min(v) FILTER (WHERE cn * 100 >= tn * 75), 1) AS p75,
             round(min(v) FILTER (WHERE cn * 100 >= tn * 95), 1) AS p95 FROM cum GROUP BY 1),
g AS (SELECT device_id, round(avg(v), 1) AS avg_pct, count(*)::BIGINT AS events FROM r GROUP BY 1)
SELECT p.device_id AS digester_id, p05, p25, p50, p75, p95, avg_pct, p95 - p05 AS spread, events FROM p JOIN g USING (device_id)
