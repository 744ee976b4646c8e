-- Repair action and cost for each abnormal substation.
SELECT substation_id, region, city, capacity_kva, avg_loss_pct, avg_load_pct, annual_loss_eur, risk_level,
       CASE WHEN avg_loss_pct > 15 THEN 'CABLE_AND_TRANSFORMER' WHEN avg_load_pct > 90 THEN 'REINFORCE_LOAD' ELSE 'STANDARD_INSPECTION' END AS action,
       (CASE WHEN avg_loss_pct > 15 THEN capacity_kva * 50 WHEN avg_load_pct > 90 THEN capacity_kva * 30 ELSE 5000 END)::DOUBLE AS fix_cost_eur
FROM {{substation_losses}} WHERE risk_level <> 'NORMAL'
