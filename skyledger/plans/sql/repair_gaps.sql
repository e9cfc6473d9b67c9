WITH answers AS (
    SELECT DISTINCT ON (city_id, day) city_id, day AS reading_date, valid, storable,
           valid AND storable AS writes, high, low, mean, rain
    FROM ({{checked_records}}) ORDER BY ingest_seq DESC
)
SELECT city_id, reading_date,
       CASE WHEN valid IS NULL THEN 'unanswered' WHEN NOT valid THEN 'rejected'
            WHEN NOT storable THEN 'unstorable' WHEN loaded_at IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome,
       if(writes, high, temp_max_c) AS temp_max_c, if(writes, low, temp_min_c) AS temp_min_c,
       if(writes, mean, temp_mean_c) AS temp_mean_c, if(writes, rain, rainfall_mm) AS rainfall_mm
FROM ({{expected_days}}) AS stored JOIN cities USING (city_id)
LEFT JOIN answers USING (city_id, reading_date)
WHERE stored.temp_max_c IS NULL OR stored.temp_min_c IS NULL OR stored.temp_mean_c IS NULL
   OR stored.rainfall_mm IS NULL
