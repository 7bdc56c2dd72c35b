WITH gaps AS (
    SELECT source, ingestion_ts AS gap_start,
           lead(ingestion_ts) OVER (PARTITION BY source ORDER BY ingestion_ts) AS next_ts,
           coalesce(next_ts, max(ingestion_ts) OVER ()) AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (SELECT DISTINCT source, ingestion_ts FROM coins_markets)
)
SELECT source, gap_start, gap_end, micros // 1000000 AS gap_seconds, next_ts IS NULL AS ongoing
FROM gaps
WHERE micros > 6 * 3600e6
