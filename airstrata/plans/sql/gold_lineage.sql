WITH silver AS (
    SELECT *, hour_utc::DATE AS day_utc FROM {{valid_records}} WHERE in_bronze
    QUALIFY precedence = min(precedence) OVER (PARTITION BY location_id, pollutant, hour_utc)
),
figures AS (SELECT location_id, pollutant, day_utc, count(*) AS hours, avg(value) AS gold_mean FROM silver GROUP BY ALL)
SELECT location_id, pollutant, day_utc, run_id, count(*) AS hour_count,
       list_sort(list(DISTINCT request_id)) AS request_ids, sum(value) / hours AS contribution, gold_mean
FROM silver JOIN figures USING (location_id, pollutant, day_utc)
GROUP BY location_id, pollutant, day_utc, run_id, hours, gold_mean
