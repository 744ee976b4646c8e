-- Distinct valid biogas events with their measures.
WITH b AS (SELECT DISTINCT body FROM device_events WHERE hub = 'biogas' AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT json_extract_string(body, '$.DigesterId') AS device_id, json_extract_string(body, '$.Timestamp') AS ts_text,
             TRY_CAST(json_extract(body, '$.DigesteurTempC') AS DOUBLE) AS temp, TRY_CAST(json_extract(body, '$.pH') AS DOUBLE) AS ph,
             TRY_CAST(json_extract(body, '$.H2SPpm') AS DOUBLE) AS h2s, TRY_CAST(json_extract(body, '$.MethanePct') AS DOUBLE) AS ch4,
             TRY_CAST(json_extract(body, '$.PowerOutputKW') AS DOUBLE) AS power, json_extract_string(body, '$.Anomaly') AS anomaly
      FROM b)
SELECT device_id, TRY_CAST(ts_text AS TIMESTAMPTZ)::TIMESTAMP AS event_ts, temp, ph, h2s, ch4, power, anomaly FROM p
WHERE device_id IS NOT NULL AND length(device_id) > 0 AND regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
