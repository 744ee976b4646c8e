-- Measured load reduction of each completed maintenance window against the announced one.
WITH m AS {{measured_quarters}},
free AS (SELECT m.* FROM m ANTI JOIN (SELECT * FROM maintenance_windows WHERE status <> 'cancelled') w
         ON w.site_id = m.site_id AND m.slot_ts BETWEEN w.start_time AND w.end_time),
normal AS (SELECT site_id, sensor_id, dayofweek(slot_ts) AS d, slot_ts::TIME AS t, avg(load_mw) AS normal_mw FROM free GROUP BY 1, 2, 3, 4),
c AS (SELECT w.window_id, count(*) AS compared_slots, sum(load_mw) / 4 AS actual_mwh, sum(normal_mw) / 4 AS normal_mwh
      FROM maintenance_windows w JOIN m ON w.site_id = m.site_id AND m.slot_ts BETWEEN w.start_time AND w.end_time
      JOIN normal n ON n.site_id = m.site_id AND n.sensor_id = m.sensor_id AND n.d = dayofweek(m.slot_ts) AND n.t = m.slot_ts::TIME
      WHERE w.status = 'completed' GROUP BY 1)
SELECT window_id, site_id, impact_pct, coalesce(compared_slots, 0)::BIGINT AS compared_slots, actual_mwh, normal_mwh,
       (1 - actual_mwh / nullif(normal_mwh, 0)) * 100 AS reduction_pct, (1 - actual_mwh / nullif(normal_mwh, 0)) * 100 - impact_pct AS deviation_pct
FROM maintenance_windows LEFT JOIN c USING (window_id) WHERE status = 'completed'
