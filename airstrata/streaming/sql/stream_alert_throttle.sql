WITH failures AS (
    SELECT DISTINCT attempt_id, client_id, job, coalesce(ended_ts, started_ts) AS failed_ts
    FROM task_attempts
    WHERE outcome = 'failed' AND try_number >= 3 AND error_kind IS DISTINCT FROM 'no_data'
),
marked AS (
    SELECT *, failed_ts > lag(failed_ts) OVER (
        PARTITION BY client_id, job ORDER BY failed_ts
    ) + INTERVAL 10 MINUTE AS opens_burst
    FROM failures
),
numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY client_id, job ORDER BY failed_ts) AS burst
    FROM marked
)
SELECT client_id, job, min(failed_ts) AS first_ts, max(failed_ts) AS last_ts, count(*) AS failure_count,
       min(attempt_id) AS first_attempt_id
FROM numbered GROUP BY client_id, job, burst
