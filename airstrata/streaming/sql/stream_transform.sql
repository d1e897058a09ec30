SELECT * EXCLUDE (is_valid_day) FROM {{station_daily}}
