WITH delivered AS ({{response_records}}),
loaded AS (
    SELECT * FROM ({{record_checks}})
    WHERE valid AND run_id NOT IN (SELECT run_id FROM ({{parsed_responses}}) WHERE load_verdict <> 'ok')
    QUALIFY bool_and(storable) OVER (PARTITION BY run_id)
)
SELECT DISTINCT ON (city_id, day) city_id, day AS reading_date, high AS temp_max_c,
       low AS temp_min_c, mean AS temp_mean_c, rain AS rainfall_mm, run_id, payload_seq, pos,
       fetched_at
FROM loaded JOIN (SELECT DISTINCT payload_seq, fetched_at FROM api_payloads) USING (payload_seq)
ORDER BY payload_seq DESC, pos DESC
