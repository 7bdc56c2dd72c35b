SELECT * FROM coins_markets
WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, ingestion_ts
    ORDER BY page_number DESC, current_price DESC, market_cap DESC, total_volume DESC,
             symbol DESC, name DESC, source DESC
) = 1
