SELECT coin_id, ingestion_ts, count(*) AS staged_rows, count(DISTINCT staged) AS variants,
       count(DISTINCT page_number) AS pages, coalesce(any_value(stored_rows), 0) AS history_rows,
       if(history_rows > 0, 'fails', 'inserts_repeats') AS effect
FROM stg_coins_markets AS staged
LEFT JOIN (SELECT coin_id, ingestion_ts, count(*) AS stored_rows FROM coins_markets GROUP BY ALL)
    USING (coin_id, ingestion_ts)
WHERE coin_id IS NOT NULL
GROUP BY coin_id, ingestion_ts
HAVING count(*) > 1
