WITH days AS (
    SELECT location_id, ts_utc::DATE AS day_utc, count(DISTINCT reading_id) AS reading_count,
           min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
    FROM raw_readings WHERE ts_utc IS NOT NULL GROUP BY ALL
)
SELECT location_id, day_utc,
       CASE WHEN location_id NOT IN (SELECT location_id FROM station_snapshots) THEN 'unknown_station'
            WHEN day_utc IN (SELECT snapshot_day FROM station_snapshots) THEN 'not_listed_that_day'
       END AS reason,
       reading_count, first_ts, last_ts
FROM days d ANTI JOIN station_snapshots s ON s.location_id = d.location_id AND s.snapshot_day = d.day_utc
WHERE reason IS NOT NULL
