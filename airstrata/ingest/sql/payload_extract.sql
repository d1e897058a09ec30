SELECT request_id, record_no, location_id, sensor_id,
       if(json_type(element, '$.parameter') = 'VARCHAR', element ->> '$.parameter', NULL) AS parameter,
       if(json_type(element, '$.unit') = 'VARCHAR', element ->> '$.unit', NULL) AS unit,
       if(json_type(element, '$.quality') = 'VARCHAR', element ->> '$.quality', NULL) AS quality,
       CASE WHEN json_type(element, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(element ->> '$.value', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(element ->> '$.value' AS DOUBLE) END AS raw_value,
       CASE WHEN regexp_full_match(element ->> '$.utc', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             AND NOT starts_with(element ->> '$.utc', '0000')
            THEN try_strptime(element ->> '$.utc', '%Y-%m-%dT%H:%M:%SZ') END AS ts_utc,
       CASE WHEN json_type(element, '$.coverage.observed') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> '$.coverage.observed' AS BIGINT) END AS observed,
       (coalesce(json_type(element, '$.value'), 'NULL') <> 'NULL' AND raw_value IS NULL)
       OR (coalesce(json_type(element, '$.utc'), 'NULL') <> 'NULL' AND ts_utc IS NULL) AS uncastable
FROM {{page_elements}}
