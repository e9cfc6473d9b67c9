SELECT run_id, rows_loaded AS logged_rows, count(ingest_seq) AS n_records,
       count(*) FILTER (valid) AS n_valid
FROM ({{run_spans}}) LEFT JOIN ({{checked_records}}) USING (run_id)
WHERE status = 'success'
GROUP BY run_id, rows_loaded
HAVING rows_loaded IS DISTINCT FROM n_valid
