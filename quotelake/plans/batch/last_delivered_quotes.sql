-- uses: accepted_quotes
SELECT * FROM accepted_quotes
QUALIFY coin_id IS NULL OR row_number() OVER (
    PARTITION BY coin_id, ingestion_ts ORDER BY file_key DESC, page_number DESC, position DESC
) = 1
