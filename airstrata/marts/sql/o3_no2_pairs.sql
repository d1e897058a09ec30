WITH silver AS {{local_silver}}
SELECT location_id, hour_utc, o3.value AS o3_value, no2.value AS no2_value,
       hour(o3.wall_time)::INT AS local_hour
FROM silver o3 JOIN silver no2 USING (location_id, hour_utc)
WHERE o3.pollutant = 'o3' AND no2.pollutant = 'no2'
