SELECT location_id, pollutant, hour_utc, day_utc, value, reading_id, sensor_id, ts_utc, load_ts
FROM {{silver}}
