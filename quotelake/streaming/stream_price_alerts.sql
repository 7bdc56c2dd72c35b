-- uses: kept_prices
WITH RECURSIVE anchors AS (
    SELECT coin_id, min(ingestion_ts) AS ingestion_ts, arg_min(price, ingestion_ts) AS price,
           NULL::DOUBLE AS anchor_price
    FROM kept_prices
    GROUP BY coin_id
    UNION ALL
    SELECT later.coin_id, min(later.ingestion_ts), arg_min(later.price, later.ingestion_ts),
           anchors.price
    FROM anchors
    JOIN kept_prices AS later
      ON later.coin_id = anchors.coin_id AND later.ingestion_ts > anchors.ingestion_ts
    WHERE later.price / anchors.price >= 1.1::DOUBLE OR later.price / anchors.price <= 0.9::DOUBLE
    GROUP BY later.coin_id, anchors.price
)
SELECT *, if(price > anchor_price, 'up', 'down') AS direction
FROM anchors
WHERE anchor_price IS NOT NULL
