-- uses: coins_daily
-- uses: gold_daily_incremental
WITH compared AS (
    SELECT coalesce(dev.coin_id, prod.coin_id) AS coin_id,
           coalesce(dev.ingestion_date, prod.ingestion_date) AS ingestion_date,
           CASE WHEN prod.ingestion_date IS NULL THEN 'added'
                WHEN dev.ingestion_date IS NULL THEN 'removed'
                ELSE 'changed'
           END AS difference,
           prod.avg_price AS old_avg_price, dev.avg_price AS new_avg_price,
           prod.max_market_cap AS old_max_market_cap, dev.max_market_cap AS new_max_market_cap,
           prod.total_volume AS old_total_volume, dev.total_volume AS new_total_volume
    FROM coins_daily AS prod
    FULL JOIN gold_daily_incremental AS dev
      ON dev.coin_id IS NOT DISTINCT FROM prod.coin_id AND dev.ingestion_date = prod.ingestion_date
)
SELECT * FROM compared
WHERE difference <> 'changed' OR len([
    pair FOR pair IN [
        [old_avg_price, new_avg_price],
        [old_max_market_cap, new_max_market_cap],
        [old_total_volume, new_total_volume]
    ]
    IF pair[1] IS DISTINCT FROM pair[2]
       AND (abs(pair[1] - pair[2]) <= 1e-9 * least(abs(pair[1]), abs(pair[2]))) IS NOT TRUE
]) > 0
