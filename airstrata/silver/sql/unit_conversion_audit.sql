WITH units AS (
    SELECT parameter, unit, pollutant, count(*) AS reading_count, count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT isnan(value) AND value > max_plausible) AS implausible_count,
           avg(value) FILTER (is_valid) AS mean_value,
           avg(CASE WHEN value > 0 AND isfinite(value) THEN ln(value) END) AS level
    FROM (SELECT DISTINCT * FROM {{converted_readings}})
    WHERE parameter IN (SELECT parameter FROM unit_rules) GROUP BY ALL
),
compared AS (
    SELECT * EXCLUDE (level), exp(level - (
        SELECT median(other.level) FROM units other
        WHERE other.pollutant = own.pollutant AND (other.parameter != own.parameter OR other.unit != own.unit)
    )) AS level_ratio
    FROM units own
)
SELECT *, CASE WHEN pollutant IS NULL THEN 'no_rule' WHEN level_ratio IS NULL THEN 'unjudged'
               WHEN round(level_ratio, 6) > 4 THEN 'too_high' WHEN round(level_ratio, 6) < 0.25 THEN 'too_low'
               ELSE 'plausible' END AS verdict
FROM compared
