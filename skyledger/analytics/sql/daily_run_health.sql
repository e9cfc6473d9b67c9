SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_seconds,
       times[(95 * len(times) + 99) // 100] AS p95_seconds
FROM (
    SELECT (make_timestamp(epoch_us(started_at)) + INTERVAL 8 HOUR)::DATE AS run_date,
           count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_success,
           count(*) FILTER (status = 'failed') AS n_failed,
           count(*) - count(finished_at) AS n_unfinished,
           coalesce(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
           list(seconds ORDER BY seconds) FILTER (status = 'success' AND seconds >= 0) AS times
    FROM (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds FROM load_runs)
    GROUP BY 1
)
