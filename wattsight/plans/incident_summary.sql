-- Incidents per severity with unresolved ones, resolution rate and mean hours to resolve.
SELECT coalesce(list_position(['critical', 'high', 'medium', 'low'], severity), 5) AS severity_order, severity, count(*) AS incidents, count_if(open)::BIGINT AS unresolved,
       round(count_if(NOT open) * 100.0 / count(*), 2) AS resolution_rate_pct,
       avg(CASE WHEN NOT open THEN date_diff('second', occurred_at, resolved_at) / 3600 END) AS mean_hours_to_resolve
FROM {{latest_incidents}} GROUP BY severity
