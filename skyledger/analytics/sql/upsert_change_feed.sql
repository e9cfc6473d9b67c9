WITH winners AS (
    SELECT DISTINCT ON (city_id, day) city_id, day AS reading_date, ingest_seq,
           high, low, mean, rain
    FROM ({{loadable_records}})
    ORDER BY ingest_seq DESC
)
SELECT city_id, reading_date, ingest_seq, high AS temp_max_c, low AS temp_min_c,
       mean AS temp_mean_c, rain AS rainfall_mm,
       CASE WHEN loaded_at IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged'
            ELSE 'update' END AS change,
       if(loaded_at IS NULL, '', differing) AS changed_columns
FROM (
    SELECT *, concat_ws(',', if(high = temp_max_c, NULL, 'temp_max_c'),
                        if(low = temp_min_c, NULL, 'temp_min_c'),
                        if(mean = temp_mean_c, NULL, 'temp_mean_c'),
                        if(rain = rainfall_mm, NULL, 'rainfall_mm')) AS differing
    FROM winners LEFT JOIN readings USING (city_id, reading_date)
)
