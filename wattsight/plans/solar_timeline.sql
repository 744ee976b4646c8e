-- Five-minute farm timeline over the last hour.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e)
SELECT to_timestamp(floor(epoch(event_ts) / 300) * 300)::TIMESTAMP AS bin_start, sum(power) AS total_power_kw,
       count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT AS anomalies, avg(irr) AS avg_irradiance, count(*)::BIGINT AS events
FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of GROUP BY 1
