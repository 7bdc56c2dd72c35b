SELECT * FROM coins_markets
WHERE ingestion_ts >= '2026-02-27 18:00:00' AND ingestion_ts < '2026-03-09 06:00:00'
