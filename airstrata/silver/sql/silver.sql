-- One valid reading per station, pollutant and hour.
SELECT * FROM {{valid_readings}}
QUALIFY row_number() OVER (
    PARTITION BY location_id, pollutant, hour_utc ORDER BY load_ts DESC, ts_utc DESC, reading_id DESC
) = 1
