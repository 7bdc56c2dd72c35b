-- The staged rows that a merge applies.
SELECT * FROM stg_coins_markets
QUALIFY coin_id IS NULL OR row_number() OVER (
    PARTITION BY coin_id, ingestion_ts
    ORDER BY page_number DESC, current_price DESC, market_cap DESC, total_volume DESC,
             symbol DESC, name DESC, source DESC
) = 1
