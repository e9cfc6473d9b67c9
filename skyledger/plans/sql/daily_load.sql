WITH loaded AS (
    SELECT * FROM ({{checked_response_records}}) WHERE run_kind = 'daily' AND valid AND run_loads
)
{{upserted}}
