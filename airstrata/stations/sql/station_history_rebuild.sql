-- `attr_hash` is any text that tells the attributes apart, so it is left out here and tested apart.
SELECT location_id, valid_from, valid_to, (row_number() OVER own)::INT AS version_no,
       CASE WHEN row_number() OVER own = 1 THEN 'new'
            WHEN lag(valid_to) OVER own = valid_from THEN 'changed' ELSE 'returned' END AS reason,
       if(row_number() OVER own = 1, '', concat_ws(',',
           if(city IS DISTINCT FROM lag(city) OVER own, 'city', NULL),
           if(country IS DISTINCT FROM lag(country) OVER own, 'country', NULL),
           if(lat IS DISTINCT FROM lag(lat) OVER own, 'lat', NULL),
           if(lon IS DISTINCT FROM lag(lon) OVER own, 'lon', NULL),
           if(region IS DISTINCT FROM lag(region) OVER own, 'region', NULL),
           if(sensor_ids IS DISTINCT FROM lag(sensor_ids) OVER own, 'sensors', NULL),
           if(station_name IS DISTINCT FROM lag(station_name) OVER own, 'station_name', NULL),
           if(status IS DISTINCT FROM lag(status) OVER own, 'status', NULL)
       )) AS changed_fields
FROM {{station_versions}} WINDOW own AS (PARTITION BY location_id ORDER BY valid_from)
