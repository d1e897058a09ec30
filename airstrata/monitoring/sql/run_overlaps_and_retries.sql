WITH runs AS (
    SELECT client_id, job, run_id, min(a.started_ts) AS started_ts,
           greatest(max(a.started_ts), max(a.ended_ts)) AS ended_ts,
           count(*) AS attempt_count, count(*) FILTER (try_number > 1) AS retry_count
    FROM (SELECT DISTINCT * FROM task_attempts) a GROUP BY client_id, job, run_id
)
SELECT client_id, job, run_id, started_ts, ended_ts,
       (SELECT count(*) FROM runs o
        WHERE o.client_id = r.client_id AND o.job = r.job AND o.run_id <> r.run_id
          AND o.started_ts < r.ended_ts AND o.ended_ts > r.started_ts) AS overlap_count,
       attempt_count, retry_count, retry_count >= 10 AND 4 * retry_count > attempt_count AS retry_storm
FROM runs r
