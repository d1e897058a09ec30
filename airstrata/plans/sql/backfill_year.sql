SELECT date_trunc('month', ts_utc)::DATE AS chunk_start, location_id,
       (chunk_start + INTERVAL 1 MONTH)::DATE AS chunk_end, count(*) AS raw_rows,
       count(*) FILTER (is_kept) AS silver_rows, sum(value) FILTER (is_kept) AS sum_value
FROM {{classified_readings}} WHERE year(ts_utc) = 2025 GROUP BY ALL
