-- Hourly site load: de-duplicated valid readings, per-sensor hourly mean summed per site,
-- with the hour's mean and maximum day-ahead price.
WITH dedup AS (SELECT DISTINCT * FROM site_loads),
valid AS (
  SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'),
                     try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                     try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS ts
  FROM dedup
  WHERE consumption_mw IS NOT NULL AND NOT isnan(consumption_mw)
    AND consumption_mw >= 0 AND consumption_mw < 10),
parsed AS (SELECT *, date_trunc('hour', ts) AS hour_ts FROM valid WHERE ts IS NOT NULL),
sensor AS (
  SELECT site_id, hour_ts, sensor_id, avg(consumption_mw) AS m, max(consumption_mw) AS mx,
         min(consumption_mw) AS mn, count(*) AS n
  FROM parsed GROUP BY site_id, hour_ts, sensor_id),
hourly AS (
  SELECT site_id, hour_ts, sum(m) AS load_mw, max(mx) AS max_reading_mw,
         min(mn) AS min_reading_mw, sum(n)::BIGINT AS readings
  FROM sensor GROUP BY site_id, hour_ts),
prices AS (
  SELECT date_trunc('hour', price_ts::TIMESTAMP) AS hour_ts, avg(price_eur) AS p, max(price_eur) AS pm
  FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD') GROUP BY 1)
SELECT h.site_id, h.hour_ts, h.load_mw, h.max_reading_mw, h.min_reading_mw, h.readings,
       p.p AS price_eur_mwh, p.pm AS max_price_eur_mwh
FROM hourly h LEFT JOIN prices p ON h.hour_ts = p.hour_ts
