WITH labels AS (
    SELECT coin_id, ingestion_ts, symbol, name FROM coins_markets
    WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, ingestion_ts ORDER BY page_number DESC, symbol DESC, name DESC
    ) = 1
), starts AS (
    SELECT * FROM labels
    QUALIFY [symbol, name] IS DISTINCT FROM
            lag([symbol, name]) OVER (PARTITION BY coin_id ORDER BY ingestion_ts)
)
SELECT coin_id, (row_number() OVER in_time)::INTEGER AS version, symbol, name,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY coin_id ORDER BY ingestion_ts)
