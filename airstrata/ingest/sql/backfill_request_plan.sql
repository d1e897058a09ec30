WITH sensors AS (
    SELECT DISTINCT location_id, unnest(sensors).sensor_id AS sensor_id FROM station_snapshots
),
requests AS (
    SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS chunk_start
    FROM sensors WHERE sensor_id IS NOT NULL
),
numbered AS (
    SELECT *, (chunk_start + INTERVAL 1 MONTH)::DATE AS chunk_end,
           row_number() OVER (ORDER BY chunk_start, location_id, sensor_id) - 1 AS seq
    FROM requests
)
SELECT *, TIMESTAMP '2026-02-01' + to_hours(seq // 2000) + to_minutes(seq % 2000 // 60) AS planned_ts
FROM numbered
