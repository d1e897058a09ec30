WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, location_id) AS fetch_count FROM {{fetches}}
    QUALIFY run_id = max(run_id) OVER (PARTITION BY window_start, location_id)
),
expected AS (
    SELECT DISTINCT window_start, location_id
    FROM (SELECT DISTINCT window_start FROM api_pages)
    JOIN station_snapshots ON snapshot_day = window_start::DATE
)
SELECT window_start, location_id, coalesce(fetch_count, 0) AS fetch_count, run_id AS last_run_id,
       CASE WHEN run_id IS NULL THEN 'missing' WHEN NOT succeeded THEN 'failed'
            WHEN latest.records = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(latest.records, 0) AS records, status IN ('failed', 'missing') AS needs_resume
FROM latest FULL JOIN expected USING (window_start, location_id)
