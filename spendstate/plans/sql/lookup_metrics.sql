-- Seed lookup calls per run and micro-batch.
SELECT run_id, batch_id, count(*) AS calls, count_if(outcome = 'error') AS errors, count(latency_ms) AS timed,
       sum(latency_ms) AS latency_sum, min(latency_ms) AS latency_min, max(latency_ms) AS latency_max, avg(latency_ms) AS latency_mean
FROM lookup_calls GROUP BY run_id, batch_id
