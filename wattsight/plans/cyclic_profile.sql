-- Mean and peak hourly site load by hour of day, with the peak-hour rank.
WITH g AS (SELECT hour(hour_ts)::INTEGER AS hour_of_day, avg(load_mw) AS avg_load_mw, max(load_mw) AS max_load_mw,
                  count(*)::BIGINT AS rows FROM {{silver_hourly}} GROUP BY 1)
SELECT *, (rank() OVER (ORDER BY avg_load_mw DESC))::INTEGER AS peak_rank FROM g
