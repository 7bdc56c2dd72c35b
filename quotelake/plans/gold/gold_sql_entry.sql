-- uses: coins_daily
-- uses: coins_latest
SELECT latest.coin_id, current_price, ingestion_ts, count(avg_price) AS priced_days,
       avg(avg_price) AS avg_7d, current_price / nullif(avg_7d, 0) AS price_ratio
FROM coins_latest AS latest
JOIN coins_daily AS daily
  ON daily.coin_id = latest.coin_id AND ingestion_date > ingestion_ts::DATE - 7
GROUP BY latest.coin_id, current_price, ingestion_ts
