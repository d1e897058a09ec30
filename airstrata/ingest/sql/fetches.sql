SELECT run_id, location_id, window_start, succeeded,
       if(succeeded, sum(len(results)), 0)::BIGINT AS records
FROM {{counted_pages}} GROUP BY run_id, location_id, window_start, succeeded
