SELECT city_name, hottest_temp_c,
       (SELECT min(reading_date) FROM readings
        WHERE city_id = peaks.city_id AND temp_max_c = hottest_temp_c) AS hottest_date,
       wettest_day_mm,
       (SELECT min(reading_date) FROM readings
        WHERE city_id = peaks.city_id AND rainfall_mm = wettest_day_mm) AS wettest_date
FROM (
    SELECT city_id, city_name, max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm
    FROM readings JOIN cities USING (city_id)
    GROUP BY ALL
) AS peaks
