-- Each element as a typed quote, with the first required key that is absent or holds junk.
-- uses: raw_members
WITH coins AS (
    SELECT page_id, position,
           any_value(text) FILTER (field = 'id') AS coin_id,
           any_value(text) FILTER (field = 'symbol') AS symbol,
           any_value(text) FILTER (field = 'name') AS name,
           any_value(number) FILTER (field = 'current_price') AS current_price,
           any_value(number) FILTER (field = 'market_cap') AS market_cap,
           any_value(number) FILTER (field = 'total_volume') AS total_volume,
           list(field) AS present,
           list(field) FILTER (text IS NOT NULL AND try_cast(text AS DOUBLE) IS NULL) AS wordy
    FROM raw_members
    GROUP BY ALL
)
SELECT * EXCLUDE (element, present, wordy),
       coalesce(json_type(element) = 'OBJECT', false) AS is_object,
       [k FOR k IN ['id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume']
          IF list_contains(present, k) IS NOT TRUE][1] AS absent,
       [k FOR k IN ['current_price', 'market_cap', 'total_volume']
          IF list_contains(wordy, k)][1] AS junk
FROM raw_elements
LEFT JOIN coins USING (page_id, position)
