WITH named AS (
    SELECT load_ts::DATE AS load_day, element,
           unnest(list_distinct(
               list_concat(json_keys(element), (SELECT list(field_name) FROM payload_fields))
           )) AS field_name
    FROM {{page_elements}} WHERE json_type(element) = 'OBJECT'
),
typed AS (
    SELECT load_day, field_name,
           CASE coalesce(json_type(element, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), '')
               WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
               ELSE 'number' END AS json_type,
           count(*) AS records
    FROM named GROUP BY ALL
)
SELECT t.*, CASE WHEN f.field_name IS NULL THEN 'added'
                 WHEN t.json_type = 'absent' AND f.is_required THEN 'removed'
                 WHEN t.json_type NOT IN ('absent', 'null', f.json_type) THEN 'retyped'
                 ELSE 'expected' END AS status
FROM typed t LEFT JOIN payload_fields f ON t.field_name = f.field_name
