-- uses: last_delivered_quotes as winners
-- uses: upserted_history
SELECT ingestion_ts, count(*) AS row_count, count(*) - count(coin_id) AS null_id_rows,
       sum(total_volume) AS total_volume
FROM upserted_history
GROUP BY ALL
