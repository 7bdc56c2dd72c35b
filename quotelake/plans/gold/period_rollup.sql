WITH periods AS (
    SELECT *, 'week' AS grain, date_trunc('week', ingestion_ts)::DATE AS period_start
    FROM coins_markets
    UNION ALL SELECT *, 'month', date_trunc('month', ingestion_ts)::DATE FROM coins_markets
    UNION ALL SELECT *, 'all', NULL FROM coins_markets
)
SELECT grain, period_start, grouping(coin_id) = 1 AS all_coins, coin_id, count(*) AS row_count,
       CASE WHEN NOT all_coins THEN avg(current_price) END AS avg_price,
       max(market_cap) AS max_market_cap, sum(total_volume) AS total_volume
FROM periods
GROUP BY grain, period_start, ROLLUP (coin_id)
