SELECT * FROM {{station_daily}}
WHERE (SELECT max(hour_utc) FROM {{valid_readings}}) >= TIMESTAMP '2025-12-31 21:00:00'
