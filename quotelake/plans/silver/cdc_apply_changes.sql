-- uses: last_changes
SELECT * FROM coins_markets ANTI JOIN last_changes USING (coin_id, ingestion_ts)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at) FROM last_changes WHERE op <> 'D'
