-- The crisis level from open critical incidents, and the incidents that it covers.
WITH o AS (SELECT *, coalesce(list_position(['critical', 'high', 'medium', 'low'], severity), 5) AS severity_order,
                  count_if(severity = 'critical') OVER ()::BIGINT AS critical_incidents FROM {{latest_incidents}} WHERE open),
l AS (SELECT *, CASE WHEN critical_incidents <= 5 THEN 1 WHEN critical_incidents <= 10 THEN 2 ELSE 3 END AS crisis_level FROM o)
SELECT crisis_level, critical_incidents, severity_order, severity, priority, incident_id, substation_id, incident_type, occurred_at, capacity_lost_pct
FROM l WHERE crisis_level = 3 OR severity_order <= crisis_level
