WITH present AS (SELECT DISTINCT location_id, snapshot_day AS seen_on FROM station_snapshots),
candidates AS (
    SELECT snapshot_day, location_id, previous_day,
           bool_or(seen_on = snapshot_day) AS is_there, bool_or(seen_on = previous_day) AS was_there
    FROM {{snapshot_calendar}} JOIN present ON seen_on IN (snapshot_day, previous_day)
    WHERE previous_day IS NOT NULL GROUP BY ALL
)
SELECT snapshot_day, c.location_id, previous_day,
       CASE WHEN is_there AND was_there THEN 'stayed' WHEN was_there THEN 'disappeared'
            WHEN seen_on IS NULL THEN 'appeared' ELSE 'reappeared' END AS change,
       seen_on AS last_seen_day
FROM candidates c ASOF LEFT JOIN present p ON c.location_id = p.location_id AND snapshot_day > seen_on
