-- Enriched hourly site load: calendar, maintenance flag, rolling 7-day baseline and
-- z-score, exact 24 h / 168 h lags, weather of the site's region and site attributes.
WITH sh AS {{silver_hourly}},
maint AS (
  SELECT DISTINCT h.site_id, h.hour_ts FROM sh h JOIN maintenance_windows m
    ON m.site_id = h.site_id AND m.status <> 'cancelled'
   AND m.start_time::TIMESTAMP <= h.hour_ts AND h.hour_ts <= m.end_time::TIMESTAMP),
base AS (
  SELECT sh.*, (dayofweek(sh.hour_ts) + 1)::INTEGER AS day_of_week, hour(sh.hour_ts)::INTEGER AS hour_of_day,
         dayofweek(sh.hour_ts) IN (0, 6) AS is_weekend, m.site_id IS NOT NULL AS in_maintenance
  FROM sh LEFT JOIN maint m ON m.site_id = sh.site_id AND m.hour_ts = sh.hour_ts),
win AS (
  SELECT *,
    avg(CASE WHEN NOT is_weekend AND NOT in_maintenance THEN load_mw END) OVER w AS baseline_7d_mw,
    avg(load_mw) OVER w AS f_mean, stddev_samp(load_mw) OVER w AS f_sd
  FROM base
  WINDOW w AS (PARTITION BY site_id ORDER BY hour_ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW)),
wx AS (
  SELECT region, obs_time::TIMESTAMP AS hour_ts, avg(temperature_c) AS temperature_c, avg(humidity_pct) AS humidity_pct,
         avg(wind_speed_ms) AS wind_speed_ms, avg(cloud_cover_pct) AS cloud_cover_pct
  FROM (SELECT DISTINCT * FROM weather_hourly) GROUP BY 1, 2)
SELECT w.site_id, w.hour_ts, w.load_mw, w.max_reading_mw, w.min_reading_mw, w.readings, w.price_eur_mwh,
       w.max_price_eur_mwh, w.day_of_week, w.hour_of_day, w.is_weekend, w.in_maintenance, w.baseline_7d_mw,
       CASE WHEN w.f_sd > 0 THEN (w.load_mw - w.f_mean) / w.f_sd ELSE 0.0 END AS z_score,
       abs(CASE WHEN w.f_sd > 0 THEN (w.load_mw - w.f_mean) / w.f_sd ELSE 0.0 END) > 3 AS is_anomaly,
       l24.load_mw AS lag_24h_mw, l168.load_mw AS lag_168h_mw,
       CASE WHEN w.baseline_7d_mw > 0 THEN w.load_mw / w.baseline_7d_mw ELSE 0.0 END AS ratio_vs_baseline,
       wx.temperature_c, wx.humidity_pct, wx.wind_speed_ms, wx.cloud_cover_pct,
       s.site_type, s.capacity_mw, s.flexible, s.region
FROM win w
LEFT JOIN sh l24 ON l24.site_id = w.site_id AND l24.hour_ts = w.hour_ts - INTERVAL 24 HOURS
LEFT JOIN sh l168 ON l168.site_id = w.site_id AND l168.hour_ts = w.hour_ts - INTERVAL 168 HOURS
LEFT JOIN sites s ON s.site_id = w.site_id
LEFT JOIN wx ON wx.region = s.region AND wx.hour_ts = w.hour_ts
