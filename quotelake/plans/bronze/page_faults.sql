-- The first rule that each page breaks, numbered from 1 to 6.
-- uses: raw_coins
WITH assessed AS (
    SELECT page_id, file_key, page_number, coalesce(len(elements), 0) AS elements,
           CASE WHEN page_number IS NULL THEN 1
                WHEN ingestion_ts IS NULL THEN 2
                WHEN raw_pages.elements IS NULL THEN 3
                WHEN len(raw_pages.elements) = 0 THEN 4
                WHEN page_id IN (SELECT page_id FROM raw_coins WHERE absent IS NOT NULL) THEN 5
                WHEN page_id IN (SELECT page_id FROM raw_coins WHERE junk IS NOT NULL) THEN 6
           END AS rule
    FROM raw_pages
)
SELECT *,
       ['no_page', 'bad_time', 'bad_json', 'empty_page', 'missing_key', 'bad_number'][rule] AS fault
FROM assessed
