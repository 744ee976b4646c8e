-- Each digester's highest hydrogen sulphide reading of the last hour (ties to the earliest).
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
r AS (SELECT e.*, row_number() OVER (PARTITION BY device_id ORDER BY h2s DESC, event_ts) AS k
      FROM e, a WHERE event_ts > as_of - INTERVAL 60 MINUTES AND event_ts <= as_of AND h2s IS NOT NULL)
SELECT device_id AS digester_id, event_ts, h2s AS h2s_ppm, ph, ch4 AS methane_pct, temp AS temp_c, anomaly FROM r WHERE k = 1
