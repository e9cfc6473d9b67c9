SELECT coalesce(nullif(translate(
           trim(split_part(split_part(error_message, ':', 1), chr(10), 1), ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(none)') AS cause,
       count(*) AS n_runs,
       count(DISTINCT (make_timestamp(epoch_us(started_at)) + INTERVAL 8 HOUR)::DATE) AS n_days,
       min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) / sum(count(*)) OVER () AS share
FROM load_runs
WHERE status = 'failed'
GROUP BY 1
