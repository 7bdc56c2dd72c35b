-- uses: landed_tries as bronze_pages
-- uses: last_delivered_quotes as winners
-- uses: upserted_history
SELECT coin_id, ingestion_ts::DATE AS ingestion_date, avg(current_price) AS avg_price,
       max(market_cap) AS max_market_cap, sum(total_volume) AS total_volume
FROM upserted_history
GROUP BY ALL
