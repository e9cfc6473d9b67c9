WITH deliveries AS (
    SELECT *, ingest_seq AS load_order,
           run_id IN (SELECT run_id FROM run_events WHERE status = 'failed') AS withdrawn
    FROM ({{loadable_records}})
), loaded AS (SELECT * FROM deliveries WHERE NOT withdrawn),
touched AS (
    SELECT city_id, day AS reading_date, arg_max(withdrawn, ingest_seq) AS undone
    FROM deliveries GROUP BY city_id, day HAVING bool_or(withdrawn)
)
SELECT city_id, reading_date,
       CASE WHEN NOT undone THEN 'kept' WHEN loaded_at IS NULL THEN 'removed'
            ELSE 'restored' END AS action,
       temp_max_c, temp_min_c, temp_mean_c, rainfall_mm
FROM touched LEFT JOIN ({{upserted}}) USING (city_id, reading_date)
