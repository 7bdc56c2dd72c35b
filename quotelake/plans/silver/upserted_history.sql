-- The history after upserting `winners`, which the file that uses this one has to name first.
SELECT * FROM coins_markets ANTI JOIN winners USING (coin_id, ingestion_ts)
UNION ALL
SELECT w.coin_id, w.symbol, w.name, w.current_price, w.market_cap, w.total_volume,
       w.page_number, w.ingestion_ts, w.source
FROM winners AS w LEFT JOIN coins_markets USING (coin_id, ingestion_ts)
