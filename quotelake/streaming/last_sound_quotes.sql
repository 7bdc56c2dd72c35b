-- uses: page_faults
SELECT * FROM raw_coins
WHERE coin_id IS NOT NULL AND page_id IN (SELECT page_id FROM page_faults WHERE fault IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY coin_id, ingestion_ts ORDER BY file_key DESC, page_number DESC, position DESC
) = 1
