-- uses: peak_caps
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY ingestion_date ORDER BY max_market_cap DESC) AS cap_rank
    FROM peak_caps
)
SELECT today.*, earlier.cap_rank - today.cap_rank AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS earlier
  ON earlier.coin_id = today.coin_id AND earlier.ingestion_date = today.ingestion_date - 1
