-- uses: kept_prices
WITH steps AS (
    SELECT *, epoch_us(ingestion_ts) - epoch_us(lag(ingestion_ts) OVER in_time) AS micros
    FROM kept_prices
    WINDOW in_time AS (PARTITION BY coin_id ORDER BY ingestion_ts)
), series AS (
    SELECT coin_id,
           list({'level': price, 'w': pow(0.5, micros / 86400e6)} ORDER BY ingestion_ts) AS s
    FROM steps GROUP BY coin_id
), days AS (
    SELECT coin_id, ingestion_date, max(ingestion_ts) AS last_ts,
           arg_max(price, ingestion_ts) AS price,
           sum(count(*)) OVER (PARTITION BY coin_id ORDER BY ingestion_date)::BIGINT AS so_far
    FROM kept_prices GROUP BY coin_id, ingestion_date
)
SELECT coin_id, ingestion_date, last_ts, price,
       list_reduce(
           s[:so_far],
           lambda old, new: {'level': new.w * old.level + (1 - new.w) * new.level, 'w': 0}
       ).level AS smoothed_price
FROM days JOIN series USING (coin_id)
