WITH layers AS (
    SELECT 'bronze' AS layer, window_start::DATE AS day_utc FROM {{ingest_bronze}}
    UNION ALL
    SELECT if(is_kept, 'silver', 'quarantine'), coalesce(ts_utc, load_ts)::DATE FROM {{classified_readings}}
    UNION ALL
    SELECT 'gold', day_utc FROM (SELECT DISTINCT location_id, pollutant, day_utc FROM {{silver}})
)
SELECT layer, day_utc, count(*) AS rows_before, count(*) AS rows_after, count(*) AS stored_rows
FROM layers GROUP BY ALL
