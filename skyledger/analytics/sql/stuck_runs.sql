SELECT run_id, started_at, status, age // 1000000 AS age_seconds
FROM (SELECT *, epoch_us(max(started_at) OVER ()) - epoch_us(started_at) AS age FROM load_runs)
WHERE finished_at IS NULL AND age > 3600000000
