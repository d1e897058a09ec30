SELECT snapshot_day, location_id, station_name, len(sensor_ids) AS sensor_count
FROM {{daily_listings}}
WHERE regexp_full_match(country, ' *[Pp][Ll] *')
  AND NOT regexp_full_match(coalesce(status, ''), ' *[Cc][Ll][Oo][Ss][Ee][Dd] *')
  AND len(sensor_ids) > 0
