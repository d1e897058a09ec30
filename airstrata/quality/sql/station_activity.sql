WITH delivered AS (
    SELECT location_id, day_utc, count(DISTINCT hour_utc) AS hours FROM {{valid_readings}} GROUP BY ALL
)
SELECT snapshot_day, s.location_id, if(day_utc = snapshot_day, hours, 0) AS hour_count,
       if(hour_count > 0, 'active', 'missing') AS activity, day_utc AS last_active_day
FROM (SELECT DISTINCT snapshot_day, location_id FROM station_snapshots) s
ASOF LEFT JOIN delivered d ON s.location_id = d.location_id AND snapshot_day >= day_utc
