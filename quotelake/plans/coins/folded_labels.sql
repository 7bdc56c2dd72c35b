-- The quotes that have an id, with ticker and title in the form in which they are compared.
SELECT *,
       translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS ticker,
       translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS title
FROM coins_markets
WHERE coin_id IS NOT NULL
