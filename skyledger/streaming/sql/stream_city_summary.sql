SELECT city_name, count(*) AS n_days, sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
       max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm,
       rank() OVER (ORDER BY sum(rainfall_mm) DESC) AS rainfall_rank
FROM ({{latest_days}})
GROUP BY city_name
