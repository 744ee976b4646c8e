-- Hourly site loads above the global mean plus three sample standard deviations, or below 0.
WITH h AS {{silver_hourly}}, s AS (SELECT avg(load_mw) AS mean_mw, stddev_samp(load_mw) AS stddev_mw FROM h)
SELECT h.site_id, h.hour_ts, h.load_mw, s.mean_mw, s.stddev_mw FROM h, s
WHERE h.load_mw > s.mean_mw + 3 * s.stddev_mw OR h.load_mw < 0
