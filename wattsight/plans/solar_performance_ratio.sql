-- Theoretical output and performance ratio of each solar event of the last 30 minutes.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e)
SELECT device_id AS inverter_id, event_ts, power AS power_kw, round(irr * cap / 1000 * 0.215, 1) AS theoretical_kw,
       CASE WHEN irr IS NULL OR cap IS NULL OR power IS NULL THEN NULL
            WHEN irr * cap / 1000 * 0.215 > 0 THEN round(power / (irr * cap / 1000 * 0.215) * 100, 1) ELSE 0.0 END AS performance_ratio,
       anomaly
FROM e, a WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of
