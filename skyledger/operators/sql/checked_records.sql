-- Each distinct raw record, checked.
WITH delivered AS (SELECT DISTINCT ON (ingest_seq) * FROM raw_records)
{{record_checks}}
