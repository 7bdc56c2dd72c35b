-- uses: merge_staging_into_silver as merged
WITH passes AS (
    SELECT 1 AS pass, * FROM merged
    UNION ALL SELECT 2, * FROM merged
    UNION ALL SELECT 2, * FROM stg_coins_markets WHERE coin_id IS NULL
)
SELECT pass, ingestion_ts::DATE AS ingestion_date, count(coin_id) AS keyed_rows,
       sum(total_volume) FILTER (coin_id IS NOT NULL) AS keyed_volume,
       count(*) - count(coin_id) AS null_id_rows
FROM passes
GROUP BY ALL
