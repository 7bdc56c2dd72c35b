-- Each day's close, and its ratio to the close of the calendar day before.
-- uses: kept_prices
WITH closes AS (
    SELECT coin_id, ingestion_date, arg_max(price, ingestion_ts) AS close
    FROM kept_prices GROUP BY ALL
)
SELECT today.*, today.close / earlier.close AS ratio
FROM closes AS today
LEFT JOIN closes AS earlier
  ON earlier.coin_id = today.coin_id AND earlier.ingestion_date = today.ingestion_date - 1
