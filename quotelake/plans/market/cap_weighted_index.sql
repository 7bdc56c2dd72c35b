-- uses: closing_quotes
WITH days AS (
    SELECT ingestion_date AS index_date,
           lag(ingestion_date) OVER (ORDER BY ingestion_date) AS before
    FROM (SELECT DISTINCT ingestion_date FROM closing_quotes)
), steps AS (
    SELECT index_date, count(earlier.coin_id) AS members,
           sum(earlier.market_cap * (today.close / earlier.close)) / sum(earlier.market_cap) AS step
    FROM days
    JOIN closing_quotes AS today ON today.ingestion_date = index_date
    LEFT JOIN closing_quotes AS earlier
      ON earlier.coin_id = today.coin_id AND earlier.ingestion_date = before
     AND earlier.place <= 100
    GROUP BY index_date
)
SELECT index_date, 1000 * product(coalesce(step, 1)) OVER (ORDER BY index_date) AS level, members
FROM steps
