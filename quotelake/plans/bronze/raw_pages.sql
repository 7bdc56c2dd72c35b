-- The distinct envelopes, with a typed time and the elements of the data if that is an array.
SELECT row_number() OVER () AS page_id, file_key, page_number, source,
       CASE WHEN ingestion_ts SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(\.\d+)?'
            THEN try_cast(ingestion_ts AS TIMESTAMP)
       END AS ingestion_ts,
       CASE WHEN NOT json_valid(data) THEN NULL
            WHEN json_type(data) = 'ARRAY' THEN json_extract(data, '$[*]')
       END AS elements
FROM (SELECT DISTINCT file_key, page_number, ingestion_ts, source, data FROM bronze_pages)
