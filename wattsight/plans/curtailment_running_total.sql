-- Sites ordered by total curtailment gain with the running total.
WITH per AS (SELECT site_id, sum(gain_eur) AS total_gain_eur FROM {{curtailment_opportunities}} GROUP BY site_id)
SELECT site_id, total_gain_eur, (row_number() OVER (ORDER BY total_gain_eur DESC, site_id))::INTEGER AS position,
       sum(total_gain_eur) OVER (ORDER BY total_gain_eur DESC, site_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_gain_eur
FROM per
