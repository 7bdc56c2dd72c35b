WITH failures AS (
    SELECT DISTINCT extract_id, page_number, attempt, requested_at,
           coalesce(status_code, 0) AS status_code
    FROM api_responses
    WHERE coalesce(status_code, 400) >= 400
), marked AS (
    SELECT *, requested_at > lag(requested_at) OVER in_time + INTERVAL 10 MINUTE AS starts
    FROM failures
    WINDOW in_time AS (PARTITION BY status_code ORDER BY requested_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY status_code ORDER BY requested_at) AS outage
    FROM marked
)
SELECT status_code, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS requests, count(DISTINCT extract_id) AS extracts
FROM numbered
GROUP BY status_code, outage
