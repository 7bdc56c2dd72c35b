-- uses: staged_winners
WITH effects AS (
    SELECT ingestion_ts, coin_id, count(h.coin_id) AS matches,
           bool_and(w IS NOT DISTINCT FROM h) AS same
    FROM staged_winners AS w LEFT JOIN coins_markets AS h USING (coin_id, ingestion_ts)
    WHERE coin_id IS NOT NULL
    GROUP BY ALL
), batches AS (
    SELECT ingestion_ts, count(*) AS staged_rows, count(*) - count(coin_id) AS null_id_rows
    FROM stg_coins_markets GROUP BY ALL
)
SELECT ingestion_ts, staged_rows, null_id_rows,
       staged_rows - null_id_rows - count(coin_id) AS superseded_rows,
       count(*) FILTER (matches = 0) AS inserts,
       count(*) FILTER (matches > 0 AND NOT same) AS updates,
       count(*) FILTER (matches > 0 AND same) AS unchanged
FROM batches LEFT JOIN effects USING (ingestion_ts)
GROUP BY ingestion_ts, staged_rows, null_id_rows
