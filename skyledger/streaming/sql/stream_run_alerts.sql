SELECT run_id,
       CASE WHEN status = 'failed' THEN 'failed'
            WHEN started_at IS NULL THEN 'no_start'
            WHEN epoch_us(finished_at) - epoch_us(started_at) > 3600000000 THEN 'slow'
            WHEN finished_at IS NULL AND epoch_us(clock) - epoch_us(started_at) > 3600000000
                THEN 'stuck' END AS alert,
       started_at, finished_at
FROM ({{run_spans}}), (SELECT max(event_at) AS clock FROM run_events)
WHERE alert IS NOT NULL
