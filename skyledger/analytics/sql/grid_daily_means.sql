SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, reading_date,
       count(*) AS n_cities,
       (round(sum(temp_mean_c) * 10 / count(temp_mean_c)) / 10)::DECIMAL(4, 1) AS mean_temp_c,
       (round(sum(rainfall_mm) * 10 / count(rainfall_mm)) / 10)::DECIMAL(6, 1) AS mean_rainfall_mm,
       max(temp_max_c) AS highest_c
FROM readings JOIN cities USING (city_id)
GROUP BY 1, 2, 3
