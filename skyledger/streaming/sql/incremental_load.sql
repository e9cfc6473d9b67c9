WITH loaded AS (
    SELECT * FROM ({{checked_response_records}})
    WHERE valid
    QUALIFY bool_and(storable) OVER (PARTITION BY payload_seq)
)
{{upserted}}
