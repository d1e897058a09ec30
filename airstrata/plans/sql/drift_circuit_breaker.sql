WITH judged AS (
    SELECT run_id, json_type(element) IS DISTINCT FROM 'OBJECT' OR EXISTS (
        SELECT 1 FROM payload_fields f
        WHERE f.is_required AND CASE coalesce(json_type(element, '/' || f.field_name), '')
            WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END NOT IN ('null', f.json_type)
    ) AS is_broken
    FROM {{page_elements}}
),
elements AS (
    SELECT run_id, count(*) AS total, count(*) FILTER (is_broken) AS broken FROM judged GROUP BY run_id
)
SELECT run_id, good_pages, coalesce(total, 0) AS records, coalesce(broken, 0) AS broken_records,
       5 * broken_records > records AS tripped, if(tripped, 0, good_pages) AS admitted_pages
FROM (SELECT run_id, count(results) AS good_pages FROM {{parsed_pages}} GROUP BY run_id)
LEFT JOIN elements USING (run_id)
