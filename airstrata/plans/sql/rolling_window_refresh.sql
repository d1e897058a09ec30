SELECT location_id, pollutant, hour_utc, value, reading_id, load_ts
FROM {{valid_readings}}
WHERE load_ts < '2026-01-01' AND hour_utc >= '2025-12-02' AND hour_utc < '2026-01-01'
QUALIFY row_number() OVER (
    PARTITION BY location_id, pollutant, hour_utc ORDER BY load_ts DESC, ts_utc DESC, reading_id DESC
) = 1
