-- Per digester and 5-minute bin over the last hour.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e)
SELECT device_id AS digester_id, to_timestamp(floor(epoch(event_ts) / 300) * 300)::TIMESTAMP AS bin_start, avg(ch4) AS avg_methane_pct,
       avg(ph) AS avg_ph, avg(power) AS avg_power_kw, count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT AS anomalies, count(*)::BIGINT AS events
FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of GROUP BY 1, 2
