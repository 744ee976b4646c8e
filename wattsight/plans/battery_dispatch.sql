-- Charge or discharge recommendation per battery and hour.
WITH e AS (SELECT *, date_trunc('hour', event_ts) AS hour_ts FROM {{battery_events}}),
site AS (SELECT device_id, hour_ts, site FROM (SELECT device_id, hour_ts, site, row_number() OVER (PARTITION BY device_id, hour_ts ORDER BY count(*) DESC, site) AS r
         FROM e WHERE site IS NOT NULL GROUP BY 1, 2, 3) WHERE r = 1),
g AS (SELECT device_id, hour_ts, avg(soc) AS soc_avg_pct, avg(power) AS power_avg_mw FROM e GROUP BY 1, 2),
p AS (SELECT date_trunc('hour', price_ts::TIMESTAMP) AS hour_ts, avg(price_eur) AS pa FROM (SELECT DISTINCT * FROM market_prices WHERE market = 'DAY_AHEAD') GROUP BY 1),
j AS (SELECT g.*, site.site AS site_id, p.pa AS price_avg_eur_mwh,
             CASE WHEN p.pa >= 300 THEN 'VERY_HIGH' WHEN p.pa >= 200 THEN 'HIGH' ELSE 'NORMAL' END AS price_signal
      FROM g LEFT JOIN site USING (device_id, hour_ts) LEFT JOIN p USING (hour_ts)),
a AS (SELECT *, CASE WHEN soc_avg_pct < 20 THEN 'CHARGE' WHEN soc_avg_pct > 90 THEN 'DISCHARGE'
                     WHEN price_signal = 'VERY_HIGH' AND soc_avg_pct > 40 THEN 'DISCHARGE'
                     WHEN price_signal = 'NORMAL' AND soc_avg_pct < 80 THEN 'CHARGE' ELSE 'HOLD' END AS action FROM j)
SELECT device_id AS battery_id, hour_ts, site_id, soc_avg_pct, power_avg_mw, price_avg_eur_mwh, price_signal, action,
       CASE WHEN action = 'DISCHARGE' AND power_avg_mw IS NOT NULL AND price_avg_eur_mwh IS NOT NULL THEN abs(power_avg_mw) * price_avg_eur_mwh ELSE 0.0 END AS gain_eur
FROM a
