WITH both_tables AS (
    SELECT 'coins_markets' AS table_name, ingestion_ts FROM coins_markets
    UNION ALL SELECT 'stg_coins_markets', ingestion_ts FROM stg_coins_markets
)
SELECT table_name, ingestion_ts::DATE AS ingestion_date, count(*) AS row_count,
       count(DISTINCT ingestion_ts) AS batches,
       min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts
FROM both_tables
GROUP BY ALL
