WITH silver AS {{silver}}
SELECT o3.location_id, o3.hour_utc, o3.value AS o3_value, no2.hour_utc AS no2_hour,
       no2.value AS no2_value, date_diff('hour', no2.hour_utc, o3.hour_utc) AS age_hours
FROM (SELECT * FROM silver WHERE pollutant = 'o3') o3
ASOF LEFT JOIN (SELECT * FROM silver WHERE pollutant = 'no2') no2
    ON o3.location_id = no2.location_id AND o3.hour_utc > no2.hour_utc
