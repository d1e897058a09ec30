WITH fits AS (
    SELECT location_id, count(*) AS pair_count, avg(o3_value) AS mean_o3, avg(no2_value) AS mean_no2,
           count(*) >= 3 AND count(DISTINCT o3_value) > 1 AND count(DISTINCT no2_value) > 1 AS can_fit,
           corr(o3_value, no2_value) AS r, regr_slope(o3_value, no2_value) AS b,
           regr_intercept(o3_value, no2_value) AS a
    FROM {{o3_no2_pairs}} GROUP BY location_id
)
SELECT location_id, pair_count, mean_o3, mean_no2, if(can_fit, r, NULL) AS correlation,
       if(can_fit, b, NULL) AS slope, if(can_fit, a, NULL) AS intercept
FROM fits
