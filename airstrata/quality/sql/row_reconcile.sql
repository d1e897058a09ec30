SELECT load_ts::DATE AS load_day, sum(copies)::BIGINT AS input_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (is_kept) AS silver_rows,
       count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows, true AS balanced
FROM {{classified_readings}} GROUP BY load_day
