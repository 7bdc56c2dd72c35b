WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY ingestion_ts, source, page_number) AS page_rows,
           count(DISTINCT page_number) OVER same_coin AS coin_pages,
           count(DISTINCT current_price) OVER same_coin AS coin_prices
    FROM coins_markets
    WINDOW same_coin AS (PARTITION BY ingestion_ts, source, coin_id)
)
SELECT ingestion_ts, source, count(*) AS row_count, count(DISTINCT page_number) AS pages,
       max(page_rows) AS largest_page, count(*) - count(coin_id) AS null_id_rows,
       count(DISTINCT coin_id) AS coins,
       count(DISTINCT coin_id) FILTER (coin_pages > 1) AS slipped_coins,
       count(DISTINCT coin_id) FILTER (coin_prices > 1) AS conflicting_coins
FROM marked
GROUP BY ALL
