-- Devices heard and missing per hub and ten minutes, with the anomaly labels seen.
WITH e AS (SELECT 'wind' AS hub, device_id, event_ts, NULL AS anomaly FROM {{wind_events}} UNION ALL SELECT 'solar', device_id, event_ts, anomaly FROM {{solar_events}}
           UNION ALL SELECT 'biogas', device_id, event_ts, anomaly FROM {{biogas_events}} UNION ALL SELECT 'battery', device_id, event_ts, NULL FROM {{battery_events}}),
w AS (SELECT *, time_bucket(INTERVAL 10 MINUTES, event_ts) AS window_start FROM e),
slots AS (SELECT hub, window_start FROM (SELECT DISTINCT hub FROM w), (SELECT DISTINCT window_start FROM w)),
roster AS (SELECT DISTINCT hub, device_id FROM w),
seen AS (SELECT hub, window_start, device_id, count(*) AS n, max(event_ts) AS last_ts FROM w GROUP BY 1, 2, 3),
labels AS (SELECT hub, window_start, list_sort(list(DISTINCT anomaly)) AS anomaly_types FROM w WHERE anomaly <> 'None' GROUP BY 1, 2)
SELECT s.hub, s.window_start, coalesce(sum(n), 0)::BIGINT AS messages, count(n) AS active_devices,
       coalesce(list(r.device_id ORDER BY r.device_id) FILTER (n IS NULL), []) AS missing_devices,
       coalesce(any_value(anomaly_types), []) AS anomaly_types, max(last_ts) AS last_message
FROM slots s JOIN roster r ON r.hub = s.hub LEFT JOIN seen ON seen.hub = s.hub AND seen.window_start = s.window_start AND seen.device_id = r.device_id
LEFT JOIN labels ON labels.hub = s.hub AND labels.window_start = s.window_start GROUP BY 1, 2
