SELECT snapshot_day, row_number() OVER days AS day_no, lag(snapshot_day) OVER days AS previous_day,
       lead(snapshot_day) OVER days AS next_day
FROM (SELECT DISTINCT snapshot_day FROM station_snapshots)
WINDOW days AS (ORDER BY snapshot_day)
