WITH prices AS (
    SELECT coin_id, ingestion_ts AS quote_ts, current_price AS price FROM coins_markets
    WHERE current_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, ingestion_ts ORDER BY page_number DESC, current_price DESC
    ) = 1
)
SELECT lookups.*, quote_ts, price
FROM quote_lookups AS lookups
ASOF LEFT JOIN prices ON lookups.coin_id = prices.coin_id AND as_of_ts >= quote_ts
