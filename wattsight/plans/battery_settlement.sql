-- Battery energy per hour at quarter-hour day-ahead prices; a reading's power holds for ten minutes at most.
WITH r AS (SELECT device_id, event_ts AS a, avg(power) AS mw FROM {{battery_events}} WHERE power IS NOT NULL GROUP BY 1, 2),
h AS (SELECT *, lead(a) OVER (PARTITION BY device_id ORDER BY a) AS b FROM r),
q AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTES, a), b - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTES)) AS slot
      FROM h WHERE b - a <= INTERVAL 10 MINUTES),
e AS (SELECT *, mw * epoch(least(b, slot + INTERVAL 15 MINUTES) - greatest(a, slot)) / 3600 AS mwh FROM q),
p AS (SELECT time_bucket(INTERVAL 15 MINUTES, price_ts::TIMESTAMP) AS slot, avg(price_eur) AS price
      FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD') GROUP BY 1)
SELECT device_id AS battery_id, date_trunc('hour', slot) AS hour_ts, sum(greatest(-mwh, 0)) AS charged_mwh, sum(greatest(mwh, 0)) AS discharged_mwh,
       sum(greatest(-mwh, 0) * coalesce(price, 0)) AS cost_eur, sum(greatest(mwh, 0) * coalesce(price, 0)) AS revenue_eur,
       sum(mwh * coalesce(price, 0)) AS net_eur
FROM e LEFT JOIN p USING (slot) GROUP BY 1, 2
