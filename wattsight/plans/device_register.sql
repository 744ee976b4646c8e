-- Latest usable rated power and commissioning date of each device.
WITH e AS (SELECT *, CASE WHEN unit = 'MW' THEN rated_power * 1000 ELSE rated_power END AS kw,
                  CASE WHEN regexp_full_match(trim(commissioned_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(commissioned_on), '%Y-%m-%d')
                       WHEN regexp_full_match(trim(commissioned_on), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(commissioned_on), '%d/%m/%Y') END::DATE AS day
           FROM device_specs),
p AS (SELECT DISTINCT ON (device_id) device_id, kw FROM e WHERE kw > 0 AND NOT isnan(kw) ORDER BY device_id, recorded_at DESC, kw DESC),
d AS (SELECT DISTINCT ON (device_id) device_id, day FROM e WHERE day IS NOT NULL ORDER BY device_id, recorded_at DESC, day DESC),
h AS (SELECT DISTINCT ON (device_id) device_id, hub FROM e ORDER BY device_id, recorded_at DESC, hub)
SELECT device_id, hub, kw AS rated_power_kw, day AS commissioned_on FROM h LEFT JOIN p USING (device_id) LEFT JOIN d USING (device_id)
