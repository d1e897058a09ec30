WITH first_runs AS (
    SELECT location_id, window_start, min(run_id) AS first_run_id FROM {{fetches}} WHERE succeeded GROUP BY ALL
),
marked AS (
    SELECT v.*, first_run_id, hour_utc >= '2026-01-01' AND hour_utc < '2026-01-01 12:00:00' OR EXISTS (
        SELECT 1 FROM rerun_requests t
        WHERE t.location_id = v.location_id AND v.hour_utc >= t.window_start AND v.hour_utc < t.window_end
    ) AS reprocessed
    FROM {{valid_records}} v JOIN first_runs USING (location_id, window_start)
)
SELECT location_id, pollutant, hour_utc, value, request_id, reprocessed
FROM marked
WHERE if(reprocessed, in_bronze AND hour_utc >= window_start AND hour_utc < window_end, run_id = first_run_id)
QUALIFY precedence = min(precedence) OVER (PARTITION BY location_id, pollutant, hour_utc)
