-- uses: page_faults
SELECT file_key, page_number, 0 AS position, fault AS reason, NULL AS field
FROM page_faults
WHERE rule <= 4
UNION ALL
SELECT file_key, page_number, position,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN absent IS NOT NULL THEN 'missing_key'
            ELSE 'bad_number'
       END,
       CASE WHEN is_object THEN coalesce(absent, junk) END
FROM raw_coins
WHERE coalesce(absent, junk) IS NOT NULL
  AND page_id IN (SELECT page_id FROM page_faults WHERE rule > 4)
