-- Hourly site load from OK readings with prices, weather, site terms and the maintenance flag.
WITH r AS (
  SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                     try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS ts
  FROM (SELECT DISTINCT * FROM site_loads)
  WHERE status = 'OK' AND consumption_mw IS NOT NULL AND NOT isnan(consumption_mw) AND consumption_mw >= 0),
sensor AS (SELECT site_id, date_trunc('hour', ts) AS hour_ts, sensor_id, sum(consumption_mw::DECIMAL(30, 12))::DOUBLE / count(*) AS m FROM r WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
h AS (SELECT site_id, hour_ts, sum(m::DECIMAL(30, 12))::DOUBLE AS load_mw FROM sensor GROUP BY 1, 2),
p AS (SELECT date_trunc('hour', price_ts::TIMESTAMP) AS hour_ts, avg(price_eur) AS pa, max(price_eur) AS pm
      FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD') GROUP BY 1),
wx AS (SELECT region, obs_time::TIMESTAMP AS hour_ts, avg(temperature_c) AS t, avg(wind_speed_ms) AS w, avg(cloud_cover_pct) AS c
       FROM (SELECT DISTINCT * FROM weather_hourly) GROUP BY 1, 2),
maint AS (SELECT DISTINCT h.site_id, h.hour_ts FROM h JOIN maintenance_windows m ON m.site_id = h.site_id AND m.status <> 'cancelled'
          AND m.start_time::TIMESTAMP <= h.hour_ts AND h.hour_ts <= m.end_time::TIMESTAMP)
SELECT h.site_id, h.hour_ts, h.load_mw, p.pa AS price_avg_eur_mwh, p.pm AS price_max_eur_mwh, wx.t AS temperature_c,
       wx.w AS wind_speed_ms, wx.c AS cloud_cover_pct, s.site_type, s.flexible, s.capacity_mw, s.baseline_mw,
       s.curtailment_price_eur_mwh, avg(h.load_mw) OVER (PARTITION BY h.site_id) AS observed_mean_mw,
       mt.site_id IS NOT NULL AS in_maintenance
FROM h LEFT JOIN p ON p.hour_ts = h.hour_ts LEFT JOIN sites s ON s.site_id = h.site_id
LEFT JOIN wx ON wx.region = s.region AND wx.hour_ts = h.hour_ts
LEFT JOIN maint mt ON mt.site_id = h.site_id AND mt.hour_ts = h.hour_ts
