-- One usable price per coin and batch.
SELECT coin_id, ingestion_ts, ingestion_ts::DATE AS ingestion_date, current_price AS price
FROM coins_markets
WHERE coin_id IS NOT NULL AND isfinite(current_price) AND current_price > 0
QUALIFY row_number() OVER (
    PARTITION BY coin_id, ingestion_ts ORDER BY page_number DESC, current_price DESC
) = 1
