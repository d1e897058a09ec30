WITH calendar AS (
    SELECT unnest(generate_series(min(load_ts)::DATE, max(load_ts)::DATE, INTERVAL 1 DAY))::DATE AS load_day
    FROM raw_readings
),
days AS (
    SELECT load_day, count(DISTINCT reading_id) AS valid_count,
           max(max(hour_utc)) OVER (ORDER BY load_day) AS newest_hour
    FROM calendar LEFT JOIN {{valid_readings}} ON load_ts::DATE = load_day GROUP BY load_day
),
judged AS (
    SELECT *, date_diff('hour', newest_hour, (load_day + 1)::TIMESTAMP) AS age_hours,
           CASE WHEN valid_count = 0 THEN 'EMPTY' WHEN age_hours > 3 THEN 'FAIL' ELSE 'PASS' END AS verdict
    FROM days
)
SELECT *, max(if(verdict = 'PASS', load_day, NULL)) OVER (ORDER BY load_day) AS published_day,
       verdict = 'FAIL' AS alert
FROM judged
