WITH changes AS (
    SELECT change_id, changed_at, count(*) AS deliveries,
           op IN ('I', 'U', 'D') AND coin_id IS NOT NULL AND ingestion_ts IS NOT NULL AS usable
    FROM coin_changes
    GROUP BY ALL
), ordered AS (
    SELECT *, change_id - min(change_id) OVER () + 1 - row_number() OVER in_log AS missing,
           epoch_us(max(changed_at) OVER in_log) - epoch_us(changed_at) AS micros_behind
    FROM changes
    WINDOW in_log AS (ORDER BY change_id)
)
SELECT changed_at::DATE AS change_date, count(*) AS changes,
       sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (NOT usable) AS ignored,
       max(missing) AS missing_so_far, count(*) FILTER (micros_behind > 0) AS backdated,
       max(micros_behind) // 1000000 AS max_backdated_seconds
FROM ordered
GROUP BY ALL
