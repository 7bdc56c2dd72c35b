-- uses: accepted_quotes
WITH landed AS (
    SELECT ingestion_ts, coin_id, list_sort(list(DISTINCT current_price)) AS raw_prices
    FROM accepted_quotes WHERE coin_id IS NOT NULL GROUP BY ALL
), loaded AS (
    SELECT ingestion_ts, coin_id, list_sort(list(DISTINCT current_price)) AS stored_prices
    FROM coins_markets WHERE coin_id IS NOT NULL GROUP BY ALL
)
SELECT ingestion_ts,
       count(raw_prices) AS raw_coins,
       count(raw_prices) FILTER (stored_prices IS NULL) AS missing_coins,
       count(stored_prices) FILTER (raw_prices IS NULL) AS extra_coins,
       count(raw_prices) FILTER (
           stored_prices IS NOT NULL AND raw_prices IS DISTINCT FROM stored_prices
       ) AS changed_coins,
       CASE WHEN ingestion_ts NOT IN (SELECT ingestion_ts FROM coins_markets) THEN 'not_loaded'
            WHEN missing_coins + extra_coins + changed_coins = 0 THEN 'matches'
            ELSE 'differs'
       END AS status
FROM (SELECT DISTINCT ingestion_ts FROM accepted_quotes)
LEFT JOIN (SELECT * FROM landed FULL JOIN loaded USING (ingestion_ts, coin_id)) USING (ingestion_ts)
GROUP BY ingestion_ts
