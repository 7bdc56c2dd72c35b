SELECT coin_id, ingestion_ts::DATE AS ingestion_date, count(*) AS snapshots,
       sum(total_volume) AS summed_volume,
       last(total_volume ORDER BY ingestion_ts, page_number, total_volume) AS traded_volume,
       summed_volume / nullif(traded_volume, 0) AS overcount
FROM coins_markets
WHERE coin_id IS NOT NULL AND isfinite(total_volume) AND total_volume >= 0
GROUP BY coin_id, ingestion_date
