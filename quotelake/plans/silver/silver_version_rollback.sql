-- uses: merge_staging_into_silver as merged
WITH versions AS (
    SELECT 1 AS version, * FROM coins_markets
    UNION ALL SELECT 2, * FROM merged
    UNION ALL SELECT 3, * FROM coins_markets
)
SELECT version, ingestion_ts::DATE AS ingestion_date, count(*) AS row_count,
       count(DISTINCT ingestion_ts) AS batches, sum(total_volume) AS total_volume
FROM versions
GROUP BY ALL
