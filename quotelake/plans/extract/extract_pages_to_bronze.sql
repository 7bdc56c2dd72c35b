-- uses: decided_pages
SELECT extract_id, page_number,
       strftime(started_at, 'Bronze/coins_markets/ingestion_date=%Y-%m-%d/')
           || strftime(started_at, 'coins_markets_%Y%m%dT%H%M%S_') || run_id || '.json' AS file_key,
       replace(strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ingestion_ts,
       source, body AS data
FROM decided_pages
QUALIFY count(failure) OVER (PARTITION BY extract_id) = 0
