SELECT * FROM coin_changes
WHERE op IN ('I', 'U', 'D') AND coin_id IS NOT NULL AND ingestion_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, ingestion_ts ORDER BY change_id DESC) = 1
