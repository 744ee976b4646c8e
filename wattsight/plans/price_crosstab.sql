-- Day-ahead quarter-hour prices above 200 per hour of day (rows) and weekday (columns).
WITH p AS (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD'),
h AS (SELECT range::INTEGER AS hour_of_day FROM range(24)),
c AS (SELECT hour(price_ts::TIMESTAMP) AS hod, dayofweek(price_ts::TIMESTAMP) AS dow, count(*) AS n
      FROM p WHERE price_eur > 200 GROUP BY 1, 2)
SELECT h.hour_of_day,
  coalesce(sum(n) FILTER (WHERE dow = 0), 0)::BIGINT AS sun, coalesce(sum(n) FILTER (WHERE dow = 1), 0)::BIGINT AS mon,
  coalesce(sum(n) FILTER (WHERE dow = 2), 0)::BIGINT AS tue, coalesce(sum(n) FILTER (WHERE dow = 3), 0)::BIGINT AS wed,
  coalesce(sum(n) FILTER (WHERE dow = 4), 0)::BIGINT AS thu, coalesce(sum(n) FILTER (WHERE dow = 5), 0)::BIGINT AS fri,
  coalesce(sum(n) FILTER (WHERE dow = 6), 0)::BIGINT AS sat, coalesce(sum(n), 0)::BIGINT AS total
FROM h LEFT JOIN c ON c.hod = h.hour_of_day GROUP BY h.hour_of_day
