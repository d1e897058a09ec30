SELECT location_id, pollutant, hour_utc, value, station_name, city, region, country,
       coalesce(snapshot_day = (SELECT max(snapshot_day) FROM station_snapshots), false) AS is_listed
FROM {{silver}} LEFT JOIN {{latest_listings}} USING (location_id)
