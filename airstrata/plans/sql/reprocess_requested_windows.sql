WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM rerun_requests t
        WHERE t.location_id = v.location_id AND v.hour_utc >= t.window_start AND v.hour_utc < t.window_end
    ) AS reprocessed
    FROM {{valid_readings}} v
)
SELECT location_id, pollutant, hour_utc, value, reading_id, reprocessed
FROM marked WHERE reprocessed OR load_ts < hour_utc + INTERVAL 2 HOUR
QUALIFY row_number() OVER (
    PARTITION BY location_id, pollutant, hour_utc ORDER BY load_ts DESC, ts_utc DESC, reading_id DESC
) = 1
