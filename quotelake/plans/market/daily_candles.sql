-- uses: kept_prices
SELECT coin_id, ingestion_date, arg_min(price, ingestion_ts) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, ingestion_ts) AS close, count(*) AS quotes
FROM kept_prices
GROUP BY ALL
