-- uses: kept_prices
WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY ingestion_ts) AS peak_price
    FROM kept_prices
), troughs AS (
    SELECT coin_id, 1 - price / peak_price AS drawdown, peak_price, ingestion_ts AS trough_ts
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY price / peak_price, ingestion_ts) = 1
)
SELECT coin_id, drawdown, peak_price, min(ingestion_ts) FILTER (price = peak_price) AS peak_ts,
       trough_ts,
       min(ingestion_ts) FILTER (price >= peak_price AND ingestion_ts > trough_ts) AS recovered_ts
FROM troughs JOIN kept_prices USING (coin_id)
GROUP BY ALL
