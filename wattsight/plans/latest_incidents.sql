-- Each incident in its latest state.
SELECT DISTINCT ON (incident_id) * REPLACE (lower(trim(severity)) AS severity), status <> 'resolved' AS open FROM incidents ORDER BY incident_id, updated_at DESC
