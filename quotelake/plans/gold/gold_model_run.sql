WITH states AS (
    SELECT 'before' AS state, coin_id, ingestion_ts::DATE AS day FROM coins_markets
    UNION ALL SELECT 'after', coin_id, ingestion_ts::DATE FROM coins_markets
    UNION ALL SELECT 'after', coin_id, ingestion_ts::DATE FROM stg_coins_markets
), sizes AS (
    SELECT state, count(*) AS quotes, count(DISTINCT (coin_id, day)) AS coin_days,
           count(DISTINCT [coin_id]) AS groups, count(DISTINCT coin_id) AS ids, max(day) AS newest
    FROM states
    GROUP BY state
), relations (relation, materialized, state) AS (
    VALUES ('dev_staging.stg_coins', 'view', 'after'),
           ('prod_staging.stg_coins', 'view', 'after'),
           ('dev_gold.coins_daily', 'table', 'after'),
           ('prod_gold.coins_daily', 'table', 'before'),
           ('dev_gold.coins_latest', 'table', 'after'),
           ('prod_gold.coins_latest', 'table', 'before')
)
SELECT relation, materialized,
       coalesce(
           CASE WHEN materialized = 'view' THEN quotes
                WHEN relation LIKE '%daily' THEN coin_days
                ELSE groups
           END, 0
       ) AS row_count,
       coalesce(ids, 0) AS coins, newest AS newest_date
FROM relations LEFT JOIN sizes USING (state)
