-- uses: merge_staging_into_silver as merged
SELECT *, 'added' AS change, count(*) AS copies
FROM (SELECT * FROM merged EXCEPT ALL SELECT * FROM coins_markets)
GROUP BY ALL
UNION ALL
SELECT *, 'removed', count(*)
FROM (SELECT * FROM coins_markets EXCEPT ALL SELECT * FROM merged)
GROUP BY ALL
