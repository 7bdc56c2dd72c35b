-- uses: closing_prices
SELECT ingestion_date, if(ratio > 1, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY ingestion_date, side ORDER BY if(ratio > 1, -ratio, ratio), coin_id
       )::INTEGER AS place,
       coin_id, close, ratio
FROM closing_prices
WHERE ratio <> 1
QUALIFY place <= 10
