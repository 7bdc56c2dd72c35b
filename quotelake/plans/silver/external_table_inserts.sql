SELECT try_number AS id, run_id AS message FROM extract_runs
UNION ALL
VALUES (1, 'manual check'), (2, 'scheduled check'), (2, 'scheduled check')
