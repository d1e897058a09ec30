WITH batches AS (
    SELECT *, load_ts::DATE AS load_day FROM {{valid_readings}}
    QUALIFY row_number() OVER (
        PARTITION BY location_id, pollutant, hour_utc, load_ts::DATE
        ORDER BY load_ts DESC, ts_utc DESC, reading_id DESC
    ) = 1
),
compared AS (
    SELECT location_id, pollutant, hour_utc, load_day, reading_id,
           lag(value) OVER (PARTITION BY location_id, pollutant, hour_utc ORDER BY load_day) AS old_value,
           value AS new_value
    FROM batches
)
SELECT *, CASE WHEN old_value IS NULL THEN 'insert' WHEN old_value = new_value THEN 'unchanged'
               ELSE 'update' END AS action
FROM compared
