-- uses: kept_prices
SELECT coin_id, ingestion_ts, price, lag(price) OVER in_time AS previous_price,
       lead(price) OVER in_time AS next_price,
       CASE WHEN price >= 5 * previous_price AND price >= 5 * next_price THEN 'up'
            WHEN previous_price >= 5 * price AND next_price >= 5 * price THEN 'down'
       END AS direction
FROM kept_prices
WINDOW in_time AS (PARTITION BY coin_id ORDER BY ingestion_ts)
QUALIFY direction IS NOT NULL
