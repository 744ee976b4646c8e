-- Safe-zone flags of each digester reading of the last 10 minutes.
WITH e AS {{biogas_events}}, a AS (SELECT max(event_ts) AS as_of FROM e),
f AS (SELECT device_id, event_ts, coalesce(temp BETWEEN 35 AND 42, false) AS temp_ok, coalesce(ph BETWEEN 6.5 AND 7.8, false) AS ph_ok,
             coalesce(h2s < 500, false) AS h2s_ok, coalesce(ch4 > 50, false) AS methane_ok
      FROM e, a WHERE event_ts > as_of - INTERVAL 10 MINUTES AND event_ts <= as_of)
SELECT device_id AS digester_id, event_ts, temp_ok, ph_ok, h2s_ok, methane_ok, temp_ok AND ph_ok AND h2s_ok AND methane_ok AS all_ok FROM f
