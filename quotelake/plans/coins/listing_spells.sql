WITH present AS (
    SELECT DISTINCT coin_id, ingestion_ts::DATE AS day, dense_rank() OVER (ORDER BY day DESC) AS age
    FROM coins_markets
), numbered AS (
    SELECT *, age + row_number() OVER (PARTITION BY coin_id ORDER BY day) AS run
    FROM present WHERE coin_id IS NOT NULL
)
SELECT coin_id, row_number() OVER (PARTITION BY coin_id ORDER BY min(day))::INTEGER AS spell,
       min(day) AS first_date, max(day) AS last_date, count(*) AS days, min(age) = 1 AS ongoing
FROM numbered
GROUP BY coin_id, run
