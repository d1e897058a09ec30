SELECT * EXCLUDE (payload, document, results),
       (generate_subscripts(results, 1) - 1)::INT AS record_no, unnest(results) AS element
FROM {{parsed_pages}}
