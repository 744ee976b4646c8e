-- Distinct valid battery events.
WITH b AS (SELECT DISTINCT body FROM device_events WHERE hub = 'battery' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT json_extract_string(body, '$.BatteryId') AS device_id, json_extract_string(body, '$.Timestamp') AS ts_text,
             json_extract_string(body, '$.SiteId') AS site, json_extract_string(body, '$.Status') AS status,
             TRY_CAST(json_extract(body, '$.SocPct') AS DOUBLE) AS soc, TRY_CAST(json_extract(body, '$.PowerMW') AS DOUBLE) AS power
      FROM b)
SELECT device_id, TRY_CAST(ts_text AS TIMESTAMPTZ)::TIMESTAMP AS event_ts, site, status, soc, power FROM p
WHERE device_id IS NOT NULL AND length(device_id) > 0 AND regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
