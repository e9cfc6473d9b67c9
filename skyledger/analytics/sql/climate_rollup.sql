SELECT city_name, coalesce(month, year, 'all') AS period, count(*) AS n_days,
       (round(sum(temp_mean_c) * 10 / count(temp_mean_c)) / 10)::DECIMAL(4, 1) AS mean_temp_c,
       max(temp_max_c) AS highest_c, min(temp_min_c) AS lowest_c,
       sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
       count(*) FILTER (rainfall_mm >= 1) AS n_wet_days
FROM (
    SELECT *, left(reading_date::VARCHAR, 4) AS year, left(reading_date::VARCHAR, 7) AS month
    FROM readings JOIN cities USING (city_id)
)
GROUP BY city_name, ROLLUP (year, month)
