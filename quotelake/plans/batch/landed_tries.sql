-- The landed envelopes, under file names that sort in the order of the tries.
-- uses: extract_pages_to_bronze
SELECT * REPLACE (printf('%020d', dense_rank() OVER (ORDER BY extract_id)) AS file_key)
FROM extract_pages_to_bronze
