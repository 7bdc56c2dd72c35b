SELECT ingestion_ts::DATE AS ingestion_date, count(*) AS row_count,
       sum(total_volume) AS total_volume, count(DISTINCT delivery) > 1 AS compacted
FROM (SELECT 1 AS delivery, * FROM coins_markets UNION ALL SELECT 2, * FROM stg_coins_markets)
GROUP BY ALL
