-- uses: folded_labels
WITH RECURSIVE labels AS (
    SELECT DISTINCT coin_id, ticker, title FROM folded_labels WHERE ticker <> '' AND title <> ''
), coins AS (
    SELECT coin_id AS member, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts
    FROM folded_labels GROUP BY coin_id
), reached AS (
    SELECT member AS coin_id, member FROM coins
    UNION
    SELECT reached.coin_id, other.coin_id
    FROM reached
    JOIN labels AS own ON own.coin_id = reached.member
    JOIN labels AS other USING (ticker, title)
)
SELECT coin_id, first(member ORDER BY first_ts, member) AS first_id,
       first(member ORDER BY last_ts DESC, member) AS current_id, count(*) AS members
FROM reached JOIN coins USING (member)
GROUP BY coin_id
