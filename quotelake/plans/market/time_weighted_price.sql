-- uses: kept_prices
WITH held AS (
    SELECT *, epoch_us(lead(ingestion_ts, 1, ingestion_date + INTERVAL 1 DAY) OVER same_day)
                  - epoch_us(ingestion_ts) AS micros
    FROM kept_prices
    WINDOW same_day AS (PARTITION BY coin_id, ingestion_date ORDER BY ingestion_ts)
)
SELECT coin_id, ingestion_date, sum(price * micros) / sum(micros) AS weighted_price,
       avg(price) AS plain_price, sum(micros) / 1e6 AS covered_seconds
FROM held
GROUP BY ALL
