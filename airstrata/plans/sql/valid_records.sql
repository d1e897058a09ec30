-- The valid records of all successful fetches. The lowest `precedence` of a key wins.
WITH converted AS (
    SELECT r.*, p.load_ts, p.run_id, p.window_start, p.window_end, u.pollutant,
           date_trunc('hour', r.ts_utc) AS hour_utc, r.raw_value * u.factor AS value
    FROM {{payload_extract}} r
    JOIN {{counted_pages}} p USING (request_id)
    JOIN unit_rules u USING (parameter, unit)
    WHERE p.succeeded AND r.ts_utc IS NOT NULL AND r.raw_value * u.factor BETWEEN 0 AND u.max_plausible
)
SELECT *, request_id IN (SELECT request_id FROM {{ingest_bronze}}) AS in_bronze,
       row_number() OVER (
           PARTITION BY location_id, pollutant, hour_utc
           ORDER BY load_ts DESC, ts_utc DESC, request_id DESC, record_no DESC
       ) AS precedence
FROM converted
