SELECT city_name, sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
       (round(sum(rainfall_mm) * 10 / count(rainfall_mm)) / 10)::DECIMAL(6, 1)
           AS avg_daily_rainfall_mm,
       rank() OVER (ORDER BY sum(rainfall_mm) DESC NULLS FIRST) AS rainfall_rank
FROM readings JOIN cities USING (city_id)
GROUP BY city_name
