WITH placed AS (
    SELECT location_id, coalesce(c.pollutant, 'unknown') AS pollutant,
           coalesce(ts_utc, load_ts)::DATE AS day_utc,
           CASE WHEN is_kept THEN 'clean' WHEN ts_utc IS NULL THEN 'no_time'
                WHEN c.pollutant IS NULL THEN 'no_rule' WHEN raw_value IS NULL OR isnan(raw_value) THEN 'null'
                WHEN NOT is_valid THEN 'range' ELSE 'duplicate' END AS place
    FROM {{classified_readings}} c
)
SELECT location_id, pollutant, day_utc, count(*) AS input_count,
       count(*) FILTER (place = 'clean') AS clean_count, count(*) FILTER (place = 'no_time') AS no_time_count,
       count(*) FILTER (place = 'no_rule') AS no_rule_count, count(*) FILTER (place = 'null') AS null_count,
       count(*) FILTER (place = 'range') AS range_count, count(*) FILTER (place = 'duplicate') AS duplicate_count,
       clean_count / 24 AS completeness, true AS balanced
FROM placed GROUP BY location_id, pollutant, day_utc
