WITH loaded AS (SELECT *, ingest_seq AS load_order FROM ({{loadable_records}}))
{{upserted}}
