-- The last value of each key of each object.
-- uses: raw_elements
WITH members AS (
    SELECT page_id, position, ingestion_ts,
           generate_subscripts(json_keys(element), 1) AS place,
           unnest(json_keys(element)) AS field, unnest(json_extract(element, '$.*')) AS value
    FROM raw_elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT page_id, position, ingestion_ts, field, value, value ->> '$' AS text,
       nullif(try_cast(text AS DOUBLE), 'NaN'::DOUBLE) AS number
FROM members
QUALIFY row_number() OVER (PARTITION BY page_id, position, field ORDER BY place DESC) = 1
