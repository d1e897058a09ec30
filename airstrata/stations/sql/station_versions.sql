-- Coordinates are rounded as decimals, so that a trailing 5 always goes up.
WITH states AS (
    SELECT location_id, snapshot_day, day_no, next_day,
           struct_pack(
               station_name, city, region, country, status,
               lat := coalesce(round(try_cast(lat::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE, lat),
               lon := coalesce(round(try_cast(lon::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE, lon),
               sensor_ids := sensor_ids
           ) AS state
    FROM {{daily_listings}} JOIN {{snapshot_calendar}} USING (snapshot_day)
),
versions AS (
    SELECT location_id, state, min(snapshot_day) AS valid_from,
           last(next_day ORDER BY snapshot_day) AS valid_to
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY location_id, state ORDER BY day_no) AS streak
        FROM states
    )
    GROUP BY location_id, state, streak
)
SELECT location_id, valid_from, valid_to, valid_to IS NULL AS is_current, state.* FROM versions
