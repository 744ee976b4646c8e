-- Risk per measure and decision per digester over the last 15 minutes.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT device_id, avg(temp) AS avg_temp_c, min(ph) AS min_ph, max(h2s) AS max_h2s_ppm, avg(ch4) AS avg_methane_pct
      FROM e, a WHERE event_ts > as_of - INTERVAL 15 MINUTES AND event_ts <= as_of GROUP BY 1),
r AS (SELECT *, CASE WHEN avg_temp_c < 35 OR avg_temp_c > 42 THEN 'RED' WHEN avg_temp_c < 36 OR avg_temp_c > 41 THEN 'ORANGE' ELSE 'GREEN' END AS temp_risk,
             CASE WHEN min_ph < 6.0 THEN 'RED' WHEN min_ph < 6.5 THEN 'ORANGE' ELSE 'GREEN' END AS ph_risk,
             CASE WHEN max_h2s_ppm > 700 THEN 'RED' WHEN max_h2s_ppm > 500 THEN 'ORANGE' ELSE 'GREEN' END AS h2s_risk,
             CASE WHEN avg_methane_pct < 45 THEN 'RED' WHEN avg_methane_pct < 50 THEN 'ORANGE' ELSE 'GREEN' END AS methane_risk FROM g)
SELECT device_id AS digester_id, avg_temp_c, min_ph, max_h2s_ppm, avg_methane_pct, temp_risk, ph_risk, h2s_risk, methane_risk,
       CASE WHEN 'RED' IN (temp_risk, ph_risk, h2s_risk) THEN 'STOP'
            WHEN 'ORANGE' IN (temp_risk, ph_risk, h2s_risk, methane_risk) OR methane_risk = 'RED' THEN 'WATCH' ELSE 'NORMAL' END AS decision
FROM r
