-- uses: accepted_quotes
WITH last_files AS (
    SELECT * FROM accepted_quotes QUALIFY file_key = max(file_key) OVER (PARTITION BY ingestion_ts)
), history AS (
    SELECT * FROM coins_markets ANTI JOIN last_files USING (ingestion_ts)
    UNION ALL
    SELECT coin_id, symbol, name, current_price, market_cap, total_volume,
           page_number, ingestion_ts, source
    FROM last_files
    QUALIFY coin_id IS NULL OR row_number() OVER (
        PARTITION BY coin_id, ingestion_ts ORDER BY page_number DESC, position DESC
    ) = 1
)
SELECT * FROM history WHERE ingestion_ts::DATE BETWEEN '2026-03-20' AND '2026-03-29'
