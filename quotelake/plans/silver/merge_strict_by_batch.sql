-- uses: staging_key_conflicts
WITH failed AS (
    SELECT ingestion_ts, count(*) AS clashes
    FROM staging_key_conflicts WHERE effect = 'fails' GROUP BY ALL
), passed AS (
    SELECT * FROM stg_coins_markets ANTI JOIN failed USING (ingestion_ts)
), merged AS (
    SELECT * FROM coins_markets ANTI JOIN passed USING (coin_id, ingestion_ts)
    UNION ALL
    SELECT passed.* FROM passed LEFT JOIN coins_markets USING (coin_id, ingestion_ts)
)
SELECT ingestion_ts, count(*) AS row_count, count(*) - count(coin_id) AS null_id_rows,
       sum(total_volume) AS total_volume, coalesce(any_value(clashes), 0) AS clashing_keys
FROM merged LEFT JOIN failed USING (ingestion_ts)
GROUP BY ALL
