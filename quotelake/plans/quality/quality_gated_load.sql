-- uses: merge_staging_into_silver as merged
WITH batches AS (
    SELECT ingestion_ts, count(*) AS staged_rows,
           count(*) - count(coin_id) FILTER (isfinite(current_price) AND current_price > 0)
               AS bad_rows,
           if(20 * bad_rows > staged_rows, 'held', 'published') AS status
    FROM stg_coins_markets
    GROUP BY ingestion_ts
), outcomes AS (
    SELECT 'held' AS status, ingestion_ts, count(*) AS stored_rows FROM coins_markets GROUP BY ALL
    UNION ALL SELECT 'published', ingestion_ts, count(*) FROM merged GROUP BY ALL
)
SELECT batches.*, coalesce(stored_rows, 0) AS history_rows
FROM batches LEFT JOIN outcomes USING (status, ingestion_ts)
