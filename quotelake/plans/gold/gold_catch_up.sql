-- uses: merge_staging_into_silver as merged
-- uses: last_changes
WITH changed AS (
    SELECT * FROM merged ANTI JOIN last_changes USING (coin_id, ingestion_ts)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at) FROM last_changes WHERE op <> 'D'
)
SELECT coin_id, ingestion_ts, current_price,
       count(DISTINCT ingestion_ts::DATE) OVER (PARTITION BY coin_id) AS days,
       max(market_cap) OVER (PARTITION BY coin_id) AS peak_market_cap
FROM changed
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY ingestion_ts DESC, page_number DESC, current_price DESC
) = 1
