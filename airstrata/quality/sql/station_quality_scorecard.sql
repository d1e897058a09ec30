WITH counts AS (
    SELECT location_id, count(*) AS reading_count, count(*) FILTER (NOT is_valid) AS invalid_count,
           count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_count,
           count(*) FILTER (is_kept) AS silver_count,
           count(*) FILTER (load_ts >= hour_utc + INTERVAL 2 HOUR) AS late_count,
           avg(is_valid::INT) AS valid_share
    FROM {{classified_readings}} GROUP BY location_id
),
spans AS (
    SELECT location_id, pollutant, date_diff('hour', min(hour_utc), max(hour_utc)) + 1 AS hours
    FROM {{silver}} GROUP BY ALL
)
SELECT counts.*, count(hours) AS pollutant_count, coalesce(sum(hours), 0)::BIGINT AS expected_hours,
       max(silver_count) / sum(hours) AS completeness
FROM counts LEFT JOIN spans USING (location_id) GROUP BY ALL
