-- Curtailment hours and total gain per price signal.
SELECT price_signal, count(*)::BIGINT AS periods, sum(gain_eur) AS gain_eur FROM {{price_signals}} WHERE action <> 'NONE' GROUP BY 1
