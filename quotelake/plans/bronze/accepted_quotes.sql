-- uses: page_faults
SELECT * FROM raw_coins WHERE file_key NOT IN (SELECT file_key FROM page_faults WHERE rule > 0)
