-- Mean hourly load per site and hour of day.
SELECT site_id, hour(hour_ts)::INTEGER AS hour_of_day, avg(load_mw) AS slot_baseline_mw, count(*)::BIGINT AS hours
FROM {{silver_hourly}} GROUP BY 1, 2
