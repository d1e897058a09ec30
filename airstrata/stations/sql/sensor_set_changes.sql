WITH compared AS (
    SELECT *, lag(snapshot_day) OVER own AS previous_day, lag(sensor_ids) OVER own AS previous_ids
    FROM {{daily_listings}} WINDOW own AS (PARTITION BY location_id ORDER BY snapshot_day)
)
SELECT location_id, snapshot_day, previous_day,
       [id FOR id IN sensor_ids IF NOT list_contains(previous_ids, id)] AS added_ids,
       [id FOR id IN previous_ids IF NOT list_contains(sensor_ids, id)] AS removed_ids,
       len(sensor_ids) AS sensor_count
FROM compared WHERE sensor_ids <> previous_ids
