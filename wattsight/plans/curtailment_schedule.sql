-- The most profitable hours per site and day, up to the hours the site may curtail.
WITH r AS (SELECT c.*, row_number() OVER (PARTITION BY site_id, hour_ts::DATE ORDER BY gain_eur DESC, hour_ts) AS gain_rank FROM {{curtailment_opportunities}} c WHERE gain_eur > 0)
SELECT site_id, hour_ts, gain_rank, potential_mw, gain_eur, signal FROM r JOIN sites USING (site_id) WHERE gain_rank <= floor(max_curtailment_hours)
