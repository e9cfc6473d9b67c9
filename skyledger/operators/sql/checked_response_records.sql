-- The records of the sound responses, checked, and whether all of their run can be loaded.
WITH delivered AS ({{response_records}})
SELECT *, [payload_seq, pos] AS load_order,
       bool_and(storable OR NOT valid) OVER (PARTITION BY run_kind, run_id)
       AND NOT EXISTS (
           SELECT 1 FROM ({{parsed_responses}}) AS response
           WHERE response.run_id = record.run_id AND response.run_kind = record.run_kind
             AND load_verdict <> 'ok'
       ) AS run_loads
FROM ({{record_checks}}) AS record
