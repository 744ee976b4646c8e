-- Output over rated power per hub, commissioning year and five-minute window.
WITH e AS (SELECT 'solar' AS hub, device_id, event_ts, power FROM {{solar_events}} UNION ALL SELECT 'biogas', device_id, event_ts, power FROM {{biogas_events}}),
d AS (SELECT e.hub, e.device_id, year(commissioned_on) AS commissioning_year, rated_power_kw AS rated, time_bucket(INTERVAL 5 MINUTES, event_ts) AS window_start, avg(power) AS p
      FROM e JOIN {{device_register}} r ON r.device_id = e.device_id WHERE power IS NOT NULL AND rated_power_kw IS NOT NULL GROUP BY ALL)
SELECT hub, commissioning_year, window_start, count(*) AS devices, sum(p) AS power_kw, sum(rated) AS rated_power_kw, sum(p) / sum(rated) * 100 AS utilization_pct
FROM d GROUP BY ALL
