SELECT date_trunc('month', reading_date)::DATE AS reading_month, count(*) AS n_readings,
       count(DISTINCT city_id) AS n_cities, min(reading_date) AS first_date,
       max(reading_date) AS last_date,
       count(*) - count(rainfall_mm + temp_max_c + temp_min_c + temp_mean_c) AS n_incomplete,
       sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm
FROM readings JOIN cities USING (city_id)
GROUP BY ALL
