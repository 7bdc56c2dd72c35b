-- uses: coins_latest
SELECT * FROM coins_latest
