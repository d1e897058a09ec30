WITH runs AS (
    SELECT run_id, job, min(a.started_ts) AS started_ts,
           if(count(a.ended_ts) = count(*), max(a.ended_ts), NULL) AS ended_ts,
           min(a.started_ts) + INTERVAL 30 MINUTE AS deadline_ts,
           count(DISTINCT attempt_id) AS attempt_count
    FROM task_attempts a GROUP BY run_id, job
),
measured AS (
    SELECT *, coalesce(ended_ts, (SELECT max(started_ts) FROM task_attempts)) AS measured_to FROM runs
)
SELECT run_id, job, started_ts, ended_ts, deadline_ts,
       (epoch_us(measured_to) - epoch_us(deadline_ts)) // 1000000 AS overrun_seconds, attempt_count
FROM measured WHERE measured_to > deadline_ts
