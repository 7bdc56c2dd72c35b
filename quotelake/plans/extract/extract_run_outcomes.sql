-- uses: decided_pages
SELECT extract_id,
       coalesce(failure, 'landed') AS outcome,
       CASE WHEN failure IS NOT NULL THEN page_number END AS failed_page,
       CASE WHEN failure = 'http_error' THEN last_status END AS status_code,
       CASE WHEN failure IS DISTINCT FROM 'http_error' THEN NULL
            WHEN json_valid(last_body) IS NOT TRUE THEN 'Failed to parse error response'
            WHEN json_type(last_body) <> 'OBJECT' OR json_type(last_body, '$.status') <> 'OBJECT'
                THEN 'Failed to parse error response'
            WHEN NOT json_exists(last_body, '$.status.error_message') THEN 'Unknown API error'
            ELSE last_body ->> '$.status.error_message'
       END AS message
FROM decided_pages
QUALIFY row_number() OVER (PARTITION BY extract_id ORDER BY failure IS NULL, page_number) = 1
