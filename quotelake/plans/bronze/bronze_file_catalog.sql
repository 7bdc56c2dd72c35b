-- uses: raw_pages
WITH names AS (
    SELECT file_key, max(landed_at) AS landed_at,
           regexp_extract(
               file_key,
               '(?s)^Bronze/coins_markets/ingestion_date=(\d{4}-\d\d-\d\d)'
                   || '/coins_markets_(\d{8}T\d{6})_(.+)\.json$',
               ['day', 'time', 'run']
           ) AS part,
           try_cast(part['day'] AS DATE) AS named_day,
           try_strptime(part['time'], '%Y%m%dT%H%M%S') AS named_time,
           named_day IS NOT NULL AND named_time IS NOT NULL AS regular
    FROM bronze_pages
    GROUP BY file_key
)
SELECT file_key,
       CASE WHEN regular THEN named_day END AS folder_date,
       CASE WHEN regular THEN named_time END AS name_ts,
       CASE WHEN regular THEN part['run'] END AS run_id,
       batch_ts,
       floor((epoch_us(landed_at) - epoch_us(batch_ts)) / 1e6)::BIGINT AS delay_seconds,
       CASE WHEN NOT regular THEN 'irregular'
            WHEN batch_ts IS NULL THEN 'no_time'
            WHEN named_day <> batch_ts::DATE OR named_time <> date_trunc('second', batch_ts)
                THEN 'misfiled'
            WHEN delay_seconds > 3600 THEN 'late'
            ELSE 'ok'
       END AS status
FROM names
JOIN (SELECT file_key, min(ingestion_ts) AS batch_ts FROM raw_pages GROUP BY ALL) USING (file_key)
