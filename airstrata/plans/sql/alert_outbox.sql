SELECT 'tasks_failed' AS kind, concat_ws('/', client_id, job, first_ts) AS about, first_ts AS alert_ts,
       job || ': final task failures of client ' || client_id || ': ' || failure_count AS subject
FROM {{stream_alert_throttle}}
UNION ALL
SELECT 'deadline', job || '/' || run_id, deadline_ts, job || ': run ' || run_id || ' missed its deadline'
FROM {{deadline_overruns}}
UNION ALL
SELECT 'no_data', run_id::VARCHAR, started_ts,
       'Ingest run ' || run_id || ': ' || if(status = 'all_failed', 'every fetch failed', 'stale data')
FROM {{ingest_run_status}} WHERE alert
