-- uses: closing_prices
WITH days AS (
    SELECT coin_id,
           unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
               AS price_date
    FROM closing_prices
    GROUP BY coin_id
)
SELECT days.coin_id, price_date, close, (price_date - ingestion_date)::INTEGER AS days_stale,
       close / lag(close) OVER (PARTITION BY days.coin_id ORDER BY price_date) - 1 AS day_return
FROM days
ASOF JOIN closing_prices ON days.coin_id = closing_prices.coin_id AND price_date >= ingestion_date
