-- uses: merge_staging_into_silver as merged
WITH daily AS (
    SELECT coin_id, ingestion_ts::DATE AS ingestion_date, avg(current_price) AS avg_price,
           max(market_cap) AS max_market_cap, sum(total_volume) AS total_volume
    FROM merged
    GROUP BY ALL
)
SELECT *, EXISTS (
           SELECT 1 FROM stg_coins_markets AS staged
           WHERE staged.coin_id IS NOT DISTINCT FROM daily.coin_id
             AND staged.ingestion_ts::DATE = daily.ingestion_date
       ) AS refreshed
FROM daily
