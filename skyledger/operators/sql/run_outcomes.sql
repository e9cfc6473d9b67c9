-- The status of each run of `findings`, with its counts or the first of its causes.
SELECT run_id, if(min(cause) IS NULL, 'success', 'failed') AS status,
       if(min(cause) IS NULL, count(*) FILTER (valid), NULL) AS rows_loaded,
       if(min(cause) IS NULL, count(*) FILTER (NOT valid), NULL) AS rows_rejected,
       min(cause) AS error_message
FROM findings
GROUP BY run_id
