-- The largest coin that stays under the limit when all larger ones are capped sets the factor.
-- uses: peak_caps
WITH trials AS (
    SELECT *, row_number() OVER by_size AS place,
           (11 - place) / 10 / sum(max_market_cap) OVER (
               by_size ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS k
    FROM peak_caps
    WINDOW by_size AS (PARTITION BY ingestion_date ORDER BY max_market_cap DESC, coin_id)
), days AS (
    SELECT ingestion_date, sum(max_market_cap) AS total,
           arg_min(k, place) FILTER (k * max_market_cap <= 0.1 OR place = 10) AS k
    FROM trials
    GROUP BY ingestion_date
    HAVING count(*) >= 10
)
SELECT peak_caps.*, max_market_cap / total AS plain_weight, least(0.1, k * max_market_cap) AS weight
FROM peak_caps JOIN days USING (ingestion_date)
