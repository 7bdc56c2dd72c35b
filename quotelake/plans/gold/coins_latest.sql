SELECT * EXCLUDE (page_number, source) FROM coins_markets
QUALIFY row_number() OVER (
    PARTITION BY coin_id
    ORDER BY ingestion_ts DESC, page_number DESC, current_price DESC, market_cap DESC,
             total_volume DESC, symbol DESC, name DESC
) = 1
