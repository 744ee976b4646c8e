-- Situation per region: open incidents, affected substations, customers and capacity, ready batteries.
WITH o AS (SELECT * FROM {{latest_incidents}} WHERE open),
s AS (SELECT region, substation_id, capacity_kva, (SELECT count(*) FROM o WHERE o.substation_id = s.substation_id) AS n,
             (SELECT count(*) FROM o WHERE o.substation_id = s.substation_id AND severity = 'critical') AS c,
             (SELECT count(*) FROM meters m WHERE m.substation_id = s.substation_id) AS customers,
             (SELECT max(capacity_lost_pct) FROM o WHERE o.substation_id = s.substation_id AND NOT isnan(capacity_lost_pct)) AS lost FROM substations s),
b AS (SELECT region, count(*) AS n FROM {{available_backup}} JOIN sites USING (site_id) GROUP BY 1)
SELECT region, sum(s.n)::BIGINT AS open_incidents, sum(c)::BIGINT AS critical_incidents, CASE WHEN sum(c) <= 5 THEN 1 WHEN sum(c) <= 10 THEN 2 ELSE 3 END AS crisis_level,
       count_if(s.n > 0)::BIGINT AS affected_substations, coalesce(sum(customers) FILTER (s.n > 0), 0)::BIGINT AS affected_customers,
       coalesce(sum(capacity_kva * coalesce(lost, 0) / 100), 0) AS lost_kva, coalesce(any_value(b.n), 0) AS backup_batteries
FROM s LEFT JOIN b USING (region) GROUP BY region
