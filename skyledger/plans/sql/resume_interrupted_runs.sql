SELECT ingest_seq, run_id, city_id, day AS reading_date, high AS temp_max_c, low AS temp_min_c,
       mean AS temp_mean_c, rain AS rainfall_mm,
       ingest_seq = max(ingest_seq) OVER (PARTITION BY city_id, day) AS written
FROM ({{loadable_records}})
QUALIFY run_id IN (SELECT run_id FROM ({{run_spans}}) WHERE finished_at IS NULL)
