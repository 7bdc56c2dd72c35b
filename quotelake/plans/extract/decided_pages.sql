-- For each run and page: the deciding body, and why the page failed, if it did.
WITH requests AS (
    SELECT DISTINCT * FROM api_responses WHERE attempt BETWEEN 1 AND 3
), deciding AS (
    SELECT * FROM requests
    WHERE status_code IS NULL OR status_code < 400
    QUALIFY row_number() OVER (PARTITION BY extract_id, page_number ORDER BY attempt) = 1
), pages AS (
    SELECT *, unnest([1, 2, 3]) AS page_number FROM extract_runs
)
SELECT pages.*, deciding.body, third.status_code AS last_status, third.body AS last_body,
       CASE WHEN deciding.attempt IS NULL THEN if(third.attempt = 3, 'http_error', 'incomplete')
            WHEN deciding.status_code IS NULL THEN 'transport_error'
            WHEN json_valid(deciding.body) IS NOT TRUE THEN 'bad_body'
            WHEN json_array_length(deciding.body) + len(json_keys(deciding.body)) = 0 THEN 'no_data'
       END AS failure
FROM pages
LEFT JOIN deciding USING (extract_id, page_number)
LEFT JOIN (SELECT * FROM requests WHERE attempt = 3) AS third USING (extract_id, page_number)
