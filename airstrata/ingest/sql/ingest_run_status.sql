WITH runs AS (
    SELECT run_id, started_ts, count(*) AS fetch_count, count(*) FILTER (NOT succeeded) AS failed_count,
           sum(records)::BIGINT AS records
    FROM {{fetches}}
    JOIN (SELECT run_id, min(load_ts) AS started_ts FROM api_pages GROUP BY run_id) USING (run_id)
    GROUP BY run_id, started_ts
)
SELECT r.*,
       CASE WHEN failed_count = fetch_count THEN 'all_failed' WHEN records = 0 THEN 'empty'
            WHEN failed_count > 0 THEN 'partial' ELSE 'ok' END AS status,
       records > 0 AS triggers_transform,
       (epoch_us(started_ts) - epoch_us(data_ts)) // 60000000 AS data_age_minutes,
       status = 'all_failed' OR coalesce(data_age_minutes > 90, true) AS alert
FROM runs r
ASOF LEFT JOIN (SELECT DISTINCT started_ts AS data_ts FROM runs WHERE records > 0) ON started_ts >= data_ts
