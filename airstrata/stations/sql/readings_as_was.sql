SELECT s.location_id, pollutant, hour_utc, value, valid_from, station_name, region, status
FROM {{silver}} s
LEFT JOIN {{station_versions}} v
    ON s.location_id = v.location_id AND valid_from <= day_utc AND day_utc < coalesce(valid_to, 'infinity')
