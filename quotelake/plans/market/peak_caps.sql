SELECT ingestion_ts::DATE AS ingestion_date, coin_id, max(market_cap) AS max_market_cap
FROM coins_markets
WHERE coin_id IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
GROUP BY ALL
