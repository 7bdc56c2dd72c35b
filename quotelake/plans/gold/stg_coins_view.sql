SELECT * EXCLUDE (page_number, source), ingestion_ts::DATE AS ingestion_date FROM coins_markets
