-- uses: kept_prices
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ingestion_ts)
                  - row_number() OVER (PARTITION BY coin_id, price ORDER BY ingestion_ts) AS run,
           ingestion_ts = max(ingestion_ts) OVER (PARTITION BY coin_id) AS is_last
    FROM kept_prices
)
SELECT coin_id, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts, price,
       count(*) AS quotes, bool_or(is_last) AS ongoing
FROM numbered
GROUP BY coin_id, price, run
HAVING quotes >= 3 AND last_ts >= first_ts + INTERVAL 24 HOUR
