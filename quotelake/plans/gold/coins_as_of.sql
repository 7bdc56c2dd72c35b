SELECT * EXCLUDE (page_number, source),
       (epoch_us(TIMESTAMP '2026-03-01 12:00:00') - epoch_us(ingestion_ts)) // 1000000
           AS age_seconds
FROM coins_markets
WHERE ingestion_ts <= '2026-03-01 12:00:00'
QUALIFY row_number() OVER (
    PARTITION BY coin_id
    ORDER BY ingestion_ts DESC, page_number DESC, current_price DESC, market_cap DESC,
             total_volume DESC, symbol DESC, name DESC
) = 1
