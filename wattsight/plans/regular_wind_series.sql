-- One-minute power series per turbine from its first to its last minute, empty minutes as NULL.
WITH e AS (SELECT device_id, to_timestamp(floor(epoch(event_ts) / 60) * 60)::TIMESTAMP AS minute_ts, power FROM {{wind_events}}),
b AS (SELECT device_id, min(minute_ts) AS a, max(minute_ts) AS z FROM e GROUP BY 1),
m AS (SELECT device_id, unnest(generate_series(a, z, INTERVAL 1 MINUTE)) AS minute_ts FROM b),
g AS (SELECT device_id, minute_ts, avg(power) AS p, count(*) AS n FROM e GROUP BY 1, 2)
SELECT m.device_id AS turbine_id, m.minute_ts, g.p AS avg_power_kw, coalesce(g.n, 0)::BIGINT AS events
FROM m LEFT JOIN g USING (device_id, minute_ts)
