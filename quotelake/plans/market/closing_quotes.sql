-- Each day's last quote that has both a price and a market cap, with its place by market cap.
WITH closing AS (
    SELECT coin_id, ingestion_ts::DATE AS ingestion_date, current_price AS close, market_cap
    FROM coins_markets
    WHERE coin_id IS NOT NULL AND isfinite(current_price) AND current_price > 0
      AND isfinite(market_cap) AND market_cap > 0
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, ingestion_date
        ORDER BY ingestion_ts DESC, page_number DESC, current_price DESC, market_cap DESC
    ) = 1
)
SELECT *, row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, coin_id) AS place
FROM closing
