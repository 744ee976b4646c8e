-- Per turbine and one-minute window over all wind events: peak temperature and vibration, mean power.
SELECT device_id AS turbine_id, to_timestamp(floor(epoch(event_ts) / 60) * 60)::TIMESTAMP AS window_start,
       (to_timestamp(floor(epoch(event_ts) / 60) * 60) + INTERVAL 1 MINUTE)::TIMESTAMP AS window_end,
       max(temp) AS max_generator_temp_c, max(vib) AS max_vibration_mm_s, avg(power) AS avg_power_kw, count(*)::BIGINT AS events
FROM {{wind_events}} GROUP BY 1, 2, 3
