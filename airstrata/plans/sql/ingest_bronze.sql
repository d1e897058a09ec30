SELECT request_id, run_id, location_id, sensor_id, window_start, window_end, page, page_limit, load_ts,
       len(results) AS records
FROM {{counted_pages}} WHERE succeeded
QUALIFY run_id = max(run_id) OVER (PARTITION BY location_id, window_start)
