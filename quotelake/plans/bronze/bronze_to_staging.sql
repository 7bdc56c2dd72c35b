-- uses: accepted_quotes
SELECT coin_id, symbol, name, current_price, market_cap, total_volume,
       page_number, ingestion_ts, source
FROM accepted_quotes
