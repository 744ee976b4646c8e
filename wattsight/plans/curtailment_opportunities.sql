-- Flexible-site hours above 0.5 MW with the price signal and the net curtailment gain.
SELECT e.site_id, e.hour_ts, e.load_mw, e.price_eur_mwh, s.curtailment_price_eur_mwh, 0.3 * e.load_mw AS potential_mw,
       CASE WHEN e.price_eur_mwh - s.curtailment_price_eur_mwh > 0
            THEN 0.3 * e.load_mw * (e.price_eur_mwh - s.curtailment_price_eur_mwh) ELSE 0.0 END AS gain_eur,
       CASE WHEN e.price_eur_mwh > 300 THEN 'MAX_CURTAIL' WHEN e.price_eur_mwh > 200 THEN 'PARTIAL_CURTAIL'
            WHEN e.price_eur_mwh < 50 THEN 'CONSUME' ELSE 'NORMAL' END AS signal
FROM {{silver_enriched}} e LEFT JOIN sites s ON s.site_id = e.site_id
WHERE e.flexible AND e.load_mw > 0.5
