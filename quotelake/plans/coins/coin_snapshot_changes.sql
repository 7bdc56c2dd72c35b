WITH snapshots AS (
    SELECT coin_id, ingestion_ts::DATE AS day, dense_rank() OVER (ORDER BY day) AS number,
           struct_pack(symbol, name, current_price, market_cap, total_volume) AS quote
    FROM coins_markets
    WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, day
        ORDER BY ingestion_ts DESC, page_number DESC, current_price DESC, market_cap DESC,
                 total_volume DESC, symbol DESC, name DESC
    ) = 1
), older AS (
    SELECT coin_id, number + 1 AS number, quote AS old_quote FROM snapshots
)
SELECT change_date, coin_id,
       CASE WHEN old_quote IS NULL THEN 'I' WHEN quote IS NULL THEN 'D' ELSE 'U' END AS op, quote.*
FROM snapshots
FULL JOIN older USING (coin_id, number)
JOIN (SELECT DISTINCT number, day AS change_date FROM snapshots) USING (number)
WHERE quote IS DISTINCT FROM old_quote
