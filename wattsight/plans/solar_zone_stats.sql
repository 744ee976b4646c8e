-- Per inverter (with its most frequent zone) and per zone over the last hour.
WITH e AS {{solar_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
r AS (SELECT e.* FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of),
z AS (SELECT device_id, zone FROM (SELECT device_id, zone, row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, zone) AS k
      FROM r WHERE zone IS NOT NULL GROUP BY 1, 2) WHERE k = 1),
x AS (SELECT r.device_id, r.power, r.eff, r.panel, r.anomaly, z.zone AS inv_zone FROM r LEFT JOIN z USING (device_id))
SELECT inv_zone AS zone, device_id AS inverter_id, avg(power) AS avg_power_kw, avg(eff) AS avg_efficiency, max(panel) AS max_panel_temp_c,
       count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT AS anomalies, count(*)::BIGINT AS events FROM x GROUP BY 1, 2
UNION ALL
SELECT inv_zone, NULL, avg(power), avg(eff), max(panel), count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT, count(*)::BIGINT FROM x GROUP BY 1
