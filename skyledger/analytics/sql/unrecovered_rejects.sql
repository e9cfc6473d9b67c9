SELECT city_id, day AS reading_date, count(*) AS n_attempts, max(fetched_at) AS last_fetched_at,
       arg_max(broken, ingest_seq) AS last_rule
FROM ({{checked_records}}) AS record
WHERE city_id IS NOT NULL AND day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM readings WHERE city_id = record.city_id AND reading_date = day)
GROUP BY city_id, day
HAVING NOT bool_or(valid)
