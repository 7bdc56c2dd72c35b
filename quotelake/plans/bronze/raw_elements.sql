-- uses: raw_pages
SELECT * EXCLUDE (elements),
       generate_subscripts(elements, 1)::INTEGER AS position, unnest(elements) AS element
FROM raw_pages
