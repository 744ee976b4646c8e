-- Risk level per inverter over the last 30 minutes.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT device_id, count_if(anomaly = 'InverterFault')::BIGINT AS faults, count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT AS anomalies,
             max(panel) AS max_panel_temp_c, avg(eff) AS avg_efficiency
      FROM e, a WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of GROUP BY 1)
SELECT device_id AS inverter_id, faults, anomalies, max_panel_temp_c, avg_efficiency,
       CASE WHEN faults > 0 THEN 'CRITICAL' WHEN max_panel_temp_c > 75 THEN 'HIGH_TEMPERATURE' WHEN anomalies > 3 THEN 'HIGH_ANOMALIES'
            WHEN avg_efficiency < 12 THEN 'MEDIUM_EFFICIENCY' ELSE 'NORMAL' END AS risk
FROM g
