SELECT location_id, window_start, count(results) AS good_pages, count(*) - count(results) AS rejected_pages,
       coalesce(sum(len(results)), 0)::BIGINT AS records, max(load_ts) AS last_load_ts
FROM {{parsed_pages}} GROUP BY ALL
