-- uses: closing_prices
WITH returns AS (
    SELECT coin_id, ingestion_date, ln(ratio) AS r FROM closing_prices WHERE ratio IS NOT NULL
), benchmarks AS (
    SELECT coin_id FROM coins_markets
    WHERE coin_id IS NOT NULL AND isfinite(current_price) AND current_price > 0
      AND isfinite(market_cap)
    GROUP BY coin_id
    ORDER BY max(market_cap) DESC, coin_id
    LIMIT 20
)
SELECT a.coin_id, b.coin_id AS benchmark_id, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation,
       CASE WHEN min(b.r) < max(b.r) THEN regr_slope(a.r, b.r) END AS beta
FROM returns AS a
JOIN returns AS b ON a.ingestion_date = b.ingestion_date AND a.coin_id <> b.coin_id
WHERE b.coin_id IN (SELECT coin_id FROM benchmarks)
GROUP BY ALL
HAVING count(*) >= 20
