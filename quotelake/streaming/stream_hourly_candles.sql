WITH ticks AS (
    SELECT DISTINCT coin_id, ingestion_ts, page_number, current_price AS price
    FROM coins_markets
    WHERE coin_id IS NOT NULL AND isfinite(current_price) AND current_price > 0
)
SELECT coin_id, date_trunc('hour', ingestion_ts) AS hour_start,
       first(price ORDER BY ingestion_ts, page_number, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ingestion_ts, page_number, price) AS close, count(*) AS quotes
FROM ticks
GROUP BY ALL
