-- Distinct valid wind events: JSON object, non-empty turbine id, timestamp with a UTC offset.
WITH b AS (SELECT DISTINCT body FROM device_events WHERE hub = 'wind' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT json_extract_string(body, '$.TurbineId') AS device_id, json_extract_string(body, '$.Timestamp') AS ts_text,
             TRY_CAST(json_extract(body, '$.PowerOutputKW') AS DOUBLE) AS power, TRY_CAST(json_extract(body, '$.WindSpeedMs') AS DOUBLE) AS wind,
             TRY_CAST(json_extract(body, '$.GeneratorTempC') AS DOUBLE) AS temp, TRY_CAST(json_extract(body, '$.VibrationMmS') AS DOUBLE) AS vib,
             json_extract_string(body, '$.ParkName') AS park
      FROM b)
SELECT device_id, TRY_CAST(ts_text AS TIMESTAMPTZ)::TIMESTAMP AS event_ts, power, wind, temp, vib, park FROM p
WHERE device_id IS NOT NULL AND length(device_id) > 0 AND regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
