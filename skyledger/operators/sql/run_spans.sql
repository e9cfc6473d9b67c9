-- Each run of the events with its earliest start and its deciding ending.
SELECT run_id, started_at, event_at AS finished_at, status, rows_loaded, error_message
FROM (
    SELECT run_id, min(event_at) AS started_at FROM run_events WHERE status = 'running' GROUP BY ALL
) FULL JOIN (
    SELECT DISTINCT ON (run_id) * FROM run_events WHERE status IN ('success', 'failed')
    ORDER BY event_at DESC, event_seq DESC
) USING (run_id)
