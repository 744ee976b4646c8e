-- Batteries whose latest event (ties to the larger charge) is available with more than 50 % charge.
WITH e AS {{battery_events}},
l AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, soc DESC NULLS LAST) AS r FROM e)
SELECT device_id AS battery_id, site AS site_id, event_ts AS last_ts, soc AS soc_pct FROM l WHERE r = 1 AND status = 'available' AND soc > 50
