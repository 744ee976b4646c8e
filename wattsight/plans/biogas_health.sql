-- Health score and status per digester over the last 30 minutes.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
g AS (SELECT device_id, min(ph) AS min_ph, max(h2s) AS max_h2s_ppm, min(temp) AS min_temp_c, avg(temp) AS avg_temp_c, avg(ch4) AS avg_methane_pct,
             count_if(anomaly IS NOT NULL AND anomaly <> 'None')::BIGINT AS anomalies, count_if(anomaly = 'Acidification')::BIGINT AS acidifications,
             count_if(anomaly = 'H2SPeak')::BIGINT AS h2s_peaks
      FROM e, a WHERE event_ts > as_of - INTERVAL 30 MINUTES AND event_ts <= as_of GROUP BY 1),
s AS (SELECT *, (CASE WHEN min_ph < 6 OR max_h2s_ppm > 700 THEN 0 WHEN min_ph < 6.5 OR max_h2s_ppm > 500 OR min_temp_c < 33 THEN 25
                      WHEN anomalies > 5 THEN 50 WHEN avg_methane_pct < 50 OR avg_temp_c < 36 THEN 65 WHEN avg_methane_pct < 55 THEN 80 ELSE 100 END)::INTEGER AS score FROM g)
SELECT device_id AS digester_id, min_ph, max_h2s_ppm, min_temp_c, avg_temp_c, avg_methane_pct, anomalies, acidifications, h2s_peaks, score,
       CASE WHEN score = 0 THEN 'CRITICAL' WHEN score <= 25 THEN 'DEGRADED' WHEN score <= 50 THEN 'UNSTABLE' WHEN score <= 65 THEN 'SUBOPTIMAL'
            WHEN score <= 80 THEN 'ACCEPTABLE' ELSE 'OPTIMAL' END AS status
FROM s
