-- uses: last_sound_quotes as winners
-- uses: upserted_history
SELECT * FROM upserted_history
