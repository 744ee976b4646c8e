-- Distinct valid solar events with their measures.
WITH b AS (SELECT DISTINCT body FROM device_events WHERE hub = 'solar' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT json_extract_string(body, '$.InverterId') AS device_id, json_extract_string(body, '$.Timestamp') AS ts_text,
             TRY_CAST(json_extract(body, '$.PowerOutputKW') AS DOUBLE) AS power, TRY_CAST(json_extract(body, '$.Irradiance') AS DOUBLE) AS irr,
             TRY_CAST(json_extract(body, '$.PanelTempC') AS DOUBLE) AS panel, TRY_CAST(json_extract(body, '$.Efficiency') AS DOUBLE) AS eff,
             TRY_CAST(json_extract(body, '$.CapacityKW') AS DOUBLE) AS cap, json_extract_string(body, '$.Anomaly') AS anomaly,
             json_extract_string(body, '$.Zone') AS zone
      FROM b)
SELECT device_id, TRY_CAST(ts_text AS TIMESTAMPTZ)::TIMESTAMP AS event_ts, power, irr, panel, eff, cap, anomaly, zone FROM p
WHERE device_id IS NOT NULL AND length(device_id) > 0 AND regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
