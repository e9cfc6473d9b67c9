SELECT run_id, coalesce(logged.started_at, events.started_at) AS started_at,
       if(events.status IS NULL, logged.finished_at, events.finished_at) AS finished_at,
       coalesce(events.status, logged.status, 'running') AS status,
       CASE events.status WHEN 'success' THEN events.rows_loaded WHEN 'failed' THEN NULL
            ELSE logged.rows_loaded END AS rows_loaded,
       CASE events.status WHEN 'failed' THEN events.error_message WHEN 'success' THEN NULL
            ELSE logged.error_message END AS error_message
FROM load_runs AS logged FULL JOIN ({{run_spans}}) AS events USING (run_id)
