-- Site hours whose price signal or load label is not normal.
SELECT p.site_id, p.hour_ts, p.price_signal, b.label, p.action
FROM {{price_signals}} p JOIN {{baseline_anomalies}} b ON b.site_id = p.site_id AND b.hour_ts = p.hour_ts
WHERE p.price_signal <> 'NORMAL' OR b.label <> 'NORMAL'
