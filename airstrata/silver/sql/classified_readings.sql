-- Each distinct reading with its number of copies, and whether silver keeps it.
SELECT *, reading_id IN (SELECT reading_id FROM {{silver}}) AS is_kept
FROM (SELECT *, count(*) AS copies FROM {{converted_readings}} GROUP BY ALL)
