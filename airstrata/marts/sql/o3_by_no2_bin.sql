SELECT if(local_hour BETWEEN 8 AND 19, 'day', 'night') AS day_part,
       (floor(no2_value / 10) * 10)::INT AS no2_bin, count(*) AS pair_count,
       count(DISTINCT location_id) AS station_count, avg(no2_value) AS mean_no2, avg(o3_value) AS mean_o3
FROM {{o3_no2_pairs}} GROUP BY ALL
