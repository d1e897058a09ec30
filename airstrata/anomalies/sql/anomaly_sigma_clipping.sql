WITH RECURSIVE passes AS (
    SELECT location_id, pollutant, count(*) AS hour_count, 0 AS round_count, list(value) AS kept
    FROM {{silver}} GROUP BY location_id, pollutant
    UNION ALL
    SELECT location_id, pollutant, hour_count, round_count + 1, remaining
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - centre) <= reach] AS remaining
        FROM (SELECT *, list_avg(kept) AS centre, 4 * list_stddev_samp(kept) + 1e-6 AS reach FROM passes)
    )
    WHERE round_count < 10 AND len(kept) > 1 AND len(remaining) < len(kept)
)
SELECT location_id, pollutant, hour_count, hour_count - len(kept) AS removed_count, round_count,
       list_avg(kept) AS kept_mean, list_stddev_samp(kept) AS kept_sd, list_max(kept) AS kept_max
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY location_id, pollutant)
