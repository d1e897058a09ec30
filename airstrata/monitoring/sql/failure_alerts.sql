WITH last_tries AS (
    SELECT * FROM task_attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id, task, location_id ORDER BY try_number DESC, attempt_id DESC
    ) = 1
)
SELECT attempt_id, run_id, job, task, location_id, try_number, error_kind,
       coalesce(ended_ts, started_ts) AS alert_ts,
       concat(job, ': ', task, ' failed in run ', run_id, ' for station ' || location_id,
              ' (' || error_kind || ')') AS subject
FROM last_tries WHERE outcome = 'failed' AND try_number >= 3 AND error_kind IS DISTINCT FROM 'no_data'
