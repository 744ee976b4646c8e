-- Readings outside the voltage band (207-253 V) or above the site's capacity.
WITH r AS (SELECT *, coalesce(try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S'), try_strptime(trim(reading_time), '%d/%m/%Y %H:%M:%S'),
                              try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S')) AS reading_ts FROM (SELECT DISTINCT * FROM site_loads)),
b AS (SELECT r.sensor_id, r.site_id, r.reading_ts, r.consumption_mw, r.voltage_v, s.capacity_mw,
             CASE WHEN r.voltage_v < 207 THEN 'VOLTAGE_LOW' WHEN r.voltage_v > 253 THEN 'VOLTAGE_HIGH'
                  WHEN r.consumption_mw IS NOT NULL AND NOT isnan(r.consumption_mw) AND r.consumption_mw >= 0 AND r.consumption_mw < 10
                       AND r.consumption_mw > s.capacity_mw THEN 'OVER_CAPACITY' END AS breach
      FROM r LEFT JOIN sites s ON s.site_id = r.site_id WHERE r.reading_ts IS NOT NULL)
SELECT * FROM b WHERE breach IS NOT NULL
