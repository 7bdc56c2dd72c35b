-- uses: closing_prices
SELECT coin_id, ingestion_date, close, avg(close) OVER seven AS mean_7d,
       avg(close) OVER thirty AS mean_30d, count(ratio) OVER thirty AS returns_30d,
       stddev_samp(ln(ratio)) OVER thirty AS volatility_30d
FROM closing_prices
WINDOW seven AS (PARTITION BY coin_id ORDER BY ingestion_date RANGE INTERVAL 6 DAY PRECEDING),
       thirty AS (PARTITION BY coin_id ORDER BY ingestion_date RANGE INTERVAL 29 DAY PRECEDING)
