-- uses: extract_run_outcomes
SELECT run_id, count(*) AS tries, count(*) FILTER (outcome = 'landed') AS landed_tries,
       first(outcome ORDER BY try_number, extract_id) AS first_outcome,
       last(outcome ORDER BY try_number, extract_id) AS last_outcome,
       (epoch_us(min(started_at) FILTER (outcome = 'landed')) - epoch_us(min(started_at)))
           // 1000000 AS delay_seconds
FROM extract_runs JOIN extract_run_outcomes USING (extract_id)
GROUP BY run_id
