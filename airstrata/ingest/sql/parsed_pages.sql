-- Each request once. `results` holds the elements of a good page and is null for any other.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS document
    FROM api_pages
)
SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
               THEN json_extract(document, '$.results[*]') END AS results
FROM documents
