-- Price signal, curtailment action and gross gain per site hour outside maintenance.
WITH c AS (SELECT *, CASE WHEN price_avg_eur_mwh >= 300 THEN 'VERY_HIGH' WHEN price_avg_eur_mwh >= 200 THEN 'HIGH' ELSE 'NORMAL' END AS price_signal
           FROM {{hourly_site_context}} WHERE NOT in_maintenance),
a AS (SELECT *, CASE WHEN coalesce(flexible, false) AND price_signal = 'VERY_HIGH' THEN 'FULL_CURTAIL'
                     WHEN coalesce(flexible, false) AND price_signal = 'HIGH' THEN 'PARTIAL_CURTAIL' ELSE 'NONE' END AS action FROM c)
SELECT site_id, hour_ts, load_mw, price_avg_eur_mwh, price_signal, action,
       CASE WHEN action <> 'NONE' AND curtailment_price_eur_mwh IS NOT NULL THEN load_mw * 0.3 * curtailment_price_eur_mwh ELSE 0.0 END AS gain_eur
FROM a
