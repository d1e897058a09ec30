WITH spellings AS (
    SELECT parameter,
           lower(regexp_replace(translate(parameter, '₀₁₂₃₄₅₆₇₈₉', '0123456789'),
                                '[^A-Za-z0-9]', '', 'g')) AS code,
           count(DISTINCT reading_id) AS reading_count, count(DISTINCT location_id) AS station_count
    FROM raw_readings WHERE parameter IS NOT NULL GROUP BY parameter
)
SELECT parameter, code, code IN ('pm25', 'pm10', 'no2', 'o3', 'so2') AS in_scope,
       parameter IN (SELECT parameter FROM unit_rules) AS in_rules, reading_count, station_count
FROM spellings
