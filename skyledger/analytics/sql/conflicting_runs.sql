WITH deliveries AS (
    SELECT DISTINCT run_id, started_at, finished_at, city_name, reading_date
    FROM raw_records JOIN ({{run_spans}}) USING (run_id)
    WHERE started_at < finished_at
)
SELECT a.run_id AS run_id_a, b.run_id AS run_id_b,
       greatest(a.started_at, b.started_at) AS overlap_start,
       least(a.finished_at, b.finished_at) AS overlap_end, count(*) AS n_shared_keys
FROM deliveries AS a JOIN deliveries AS b USING (city_name, reading_date)
WHERE a.run_id < b.run_id AND a.started_at < b.finished_at AND b.started_at < a.finished_at
GROUP BY ALL
