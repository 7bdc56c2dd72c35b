WITH prices AS (
    SELECT coin_id, date_trunc('hour', ingestion_ts) AS hour, source,
           last(current_price ORDER BY ingestion_ts, page_number, current_price) AS price
    FROM coins_markets
    WHERE coin_id IS NOT NULL AND source IS NOT NULL
      AND isfinite(current_price) AND current_price > 0
    GROUP BY ALL
), spreads AS (
    SELECT coin_id, hour, max(price) / min(price) - 1 AS spread
    FROM prices GROUP BY ALL HAVING count(*) > 1
)
SELECT coin_id, hour::DATE AS ingestion_date, count(*) AS hours,
       avg(spread) AS mean_spread, max(spread) AS max_spread
FROM spreads
GROUP BY ALL
