WITH entries AS (
    SELECT location_id, snapshot_day, unnest(sensors, recursive := true) FROM {{daily_listings}}
)
SELECT location_id, sensor_id, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day,
       count(DISTINCT snapshot_day) AS days_listed,
       first(e.parameter ORDER BY snapshot_day DESC, e.parameter NULLS LAST) AS parameter,
       max(snapshot_day) = (SELECT max(snapshot_day) FROM station_snapshots) AS is_current
FROM entries e WHERE sensor_id IS NOT NULL GROUP BY location_id, sensor_id
