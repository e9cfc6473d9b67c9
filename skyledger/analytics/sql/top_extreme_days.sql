WITH lists (city_id, reading_date, kind, value, sort_key) AS (
    SELECT city_id, reading_date, 'hottest', temp_max_c, -temp_max_c FROM readings
    UNION ALL SELECT city_id, reading_date, 'coldest', temp_min_c, temp_min_c FROM readings
    UNION ALL SELECT city_id, reading_date, 'wettest', rainfall_mm, -rainfall_mm FROM readings
)
SELECT city_name, kind,
       row_number() OVER (PARTITION BY city_id, kind ORDER BY sort_key, reading_date)::INTEGER
           AS place,
       reading_date, value
FROM lists JOIN cities USING (city_id)
WHERE value IS NOT NULL
QUALIFY place <= 5
