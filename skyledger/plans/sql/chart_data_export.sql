WITH trends AS ({{reading_trends}}), points (chart, series, city_name, date_label, value) AS (
    SELECT 'moving_avg_temp', 'temp_7day_avg_c', city_name, reading_date::VARCHAR, temp_7day_avg_c
    FROM trends
    UNION ALL
    SELECT 'day_over_day_change', 'temp_change_c', city_name, reading_date::VARCHAR, temp_change_c
    FROM trends WHERE city_id = (SELECT min(city_id) FROM cities)
    UNION ALL
    SELECT 'rainfall_ranking', 'total_rainfall_mm', city_name, '', sum(rainfall_mm)
    FROM trends GROUP BY city_name
    UNION ALL
    SELECT 'extremes_per_city', 'hottest_temp_c', city_name, '', max(temp_max_c)
    FROM trends GROUP BY city_name
    UNION ALL
    SELECT 'extremes_per_city', 'wettest_day_mm', city_name, '', max(rainfall_mm)
    FROM trends GROUP BY city_name
)
SELECT * REPLACE (value::DECIMAL(16, 1) AS value) FROM points WHERE value IS NOT NULL
