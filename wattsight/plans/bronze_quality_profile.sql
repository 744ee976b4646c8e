-- Profile of the raw readings: rows, distinct keys, repeated rows, missing, negative, over 10.
SELECT count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sensor_id, reading_time FROM site_loads))::BIGINT AS distinct_keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_loads)))::BIGINT AS duplicate_rows,
       count_if(consumption_mw IS NULL OR isnan(consumption_mw))::BIGINT AS null_values,
       count_if(consumption_mw < 0)::BIGINT AS negative_values,
       count_if(consumption_mw > 10 AND NOT isnan(consumption_mw))::BIGINT AS over_10
FROM site_loads
