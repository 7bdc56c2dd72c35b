-- uses: staged_winners as winners
-- uses: upserted_history
SELECT * FROM upserted_history
