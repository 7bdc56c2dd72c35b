-- uses: merge_staging_into_silver as merged
SELECT ingestion_ts, count(*) AS row_count, count(*) - count(coin_id) AS null_id_rows,
       sum(total_volume) AS total_volume
FROM merged
GROUP BY ALL
