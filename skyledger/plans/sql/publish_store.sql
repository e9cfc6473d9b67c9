WITH series AS (SELECT * FROM readings JOIN cities USING (city_id) WHERE length(city_name) <= 50),
records AS (
    SELECT city_name, sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
           rank() OVER (ORDER BY sum(rainfall_mm) DESC NULLS FIRST) AS rainfall_rank,
           max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm
    FROM series GROUP BY city_name
)
SELECT city_name, reading_date, temp_7day_avg_c, temp_change_c::DECIMAL(5, 1) AS temp_change_c,
       total_rainfall_mm, rainfall_rank, hottest_temp_c, wettest_day_mm
FROM ({{series_trends}}) JOIN records USING (city_name)
