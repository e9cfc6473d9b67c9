SELECT * EXCLUDE (run_id, run_kind, verdict) FROM ({{response_records}}) WHERE verdict = 'ok'
