SELECT city_id, city_name, count(reading_date) AS n_readings,
       count(rainfall_mm + temp_max_c + temp_min_c + temp_mean_c) AS n_complete,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       max(loaded_at) AS last_loaded_at, (horizon - last_date)::INTEGER AS days_behind,
       n_complete / (horizon - first_date + 1) AS coverage
FROM cities LEFT JOIN readings USING (city_id), (SELECT max(reading_date) AS horizon FROM readings)
GROUP BY city_id, city_name, horizon
