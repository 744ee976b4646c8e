-- The twenty abnormal substations with the highest mean loss.
SELECT (row_number() OVER (ORDER BY avg_loss_pct DESC, substation_id))::INTEGER AS rank, substation_id, region, city,
       avg_loss_pct, max_load_pct, total_loss_kwh, annual_loss_eur, risk_level
FROM {{substation_losses}} WHERE risk_level <> 'NORMAL' ORDER BY avg_loss_pct DESC, substation_id LIMIT 20
