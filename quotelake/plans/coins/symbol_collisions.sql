-- uses: folded_labels
WITH coins AS (
    SELECT coin_id, ticker, market_cap FROM folded_labels
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id
        ORDER BY ingestion_ts DESC, page_number DESC, market_cap DESC, symbol DESC
    ) = 1
)
SELECT *, count(*) OVER (PARTITION BY ticker) AS claimants,
       row_number() OVER (PARTITION BY ticker ORDER BY market_cap DESC, coin_id) AS preference
FROM coins
WHERE ticker <> ''
QUALIFY claimants > 1
