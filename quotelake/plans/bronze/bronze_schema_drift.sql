-- uses: raw_members
WITH seen AS (
    SELECT ingestion_ts::DATE AS ingestion_date, field,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(json_type(value)), 'null')
           END AS json_type,
           count(*) AS objects
    FROM raw_members
    WHERE ingestion_ts IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT ingestion_date, lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_day
    FROM (SELECT DISTINCT ingestion_date FROM seen)
), earlier AS (
    SELECT next_day AS ingestion_date, field, json_type, true AS seen_before
    FROM seen JOIN days USING (ingestion_date)
    WHERE next_day IS NOT NULL
)
SELECT ingestion_date, field, json_type, coalesce(seen.objects, 0) AS objects,
       CASE WHEN seen.objects IS NULL THEN 'vanished' WHEN seen_before THEN 'kept' ELSE 'appeared'
       END AS change,
       field IN ('id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume') AS required
FROM seen FULL JOIN earlier USING (ingestion_date, field, json_type)
