SELECT requested_at::DATE AS request_date, source,
       count(*) AS requests,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code >= 400 AND status_code <> 429) AS other_errors,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       count(*) FILTER (attempt > 1) AS retries,
       list(elapsed_ms ORDER BY elapsed_ms)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM api_responses)
LEFT JOIN extract_runs USING (extract_id)
GROUP BY ALL
