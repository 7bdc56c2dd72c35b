-- uses: closing_quotes
SELECT today.ingestion_date, count(*) AS coins, sum(today.market_cap) AS total_market_cap,
       arg_min(today.coin_id, today.place) AS top_coin_id,
       max(today.market_cap) / total_market_cap AS top_share,
       sum(today.market_cap) FILTER (today.place <= 10) / total_market_cap AS top10_share,
       count(*) FILTER (today.close > earlier.close) AS gainers,
       count(*) FILTER (today.close < earlier.close) AS losers
FROM closing_quotes AS today
LEFT JOIN closing_quotes AS earlier
  ON earlier.coin_id = today.coin_id AND earlier.ingestion_date = today.ingestion_date - 1
GROUP BY today.ingestion_date
