SELECT coin_id, ingestion_ts::DATE AS ingestion_date, avg(current_price) AS avg_price,
       max(market_cap) AS max_market_cap, sum(total_volume) AS total_volume
FROM coins_markets
GROUP BY ALL
