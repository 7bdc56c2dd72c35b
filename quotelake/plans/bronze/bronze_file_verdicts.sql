-- uses: page_faults
SELECT file_key, coalesce(arg_min(fault, rule), 'ok') AS verdict,
       count(*) AS envelopes, sum(elements)::BIGINT AS elements
FROM page_faults
GROUP BY file_key
