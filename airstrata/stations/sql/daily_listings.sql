-- The listing that counts for each station and day, with its set of sensors.
SELECT *, coalesce(list_sort(list_distinct([s.sensor_id FOR s IN sensors])), []) AS sensor_ids
FROM station_snapshots
QUALIFY row_number() OVER (PARTITION BY location_id, snapshot_day ORDER BY listing_id DESC) = 1
