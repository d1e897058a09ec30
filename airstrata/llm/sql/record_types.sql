-- Whether each page is archived as a response or as a revisit of another.
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       if(page_id = max(page_id) OVER same, 'response', 'revisit') AS record_type,
       nullif(max(page_id) OVER same, page_id) AS refers_to
FROM pages WINDOW same AS (PARTITION BY coalesce(html, ''))
