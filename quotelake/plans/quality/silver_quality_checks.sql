WITH tested AS (
    SELECT ingestion_ts::DATE AS ingestion_date,
           coin_id IS NULL AS coin_id_not_null,
           symbol IS NULL AS symbol_not_null,
           name IS NULL AS name_not_null,
           current_price IS NULL AS price_not_null,
           NOT (isfinite(current_price) AND current_price > 0) AS price_positive,
           market_cap < 0 OR total_volume < 0 AS amounts_not_negative,
           page_number NOT BETWEEN 1 AND 3 AS page_in_range,
           count(coin_id) OVER (PARTITION BY coin_id, ingestion_ts) > 1 AS key_unique
    FROM coins_markets
)
SELECT ingestion_date, check_name, count(*) AS row_count, count(*) FILTER (fails) AS failures,
       failures = 0 AS passed
FROM tested UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
GROUP BY ingestion_date, check_name
