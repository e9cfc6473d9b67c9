WITH loaded AS (
    SELECT * FROM ({{checked_response_records}}) WHERE run_kind = 'backfill' AND valid AND run_loads
)
{{upserted}}
