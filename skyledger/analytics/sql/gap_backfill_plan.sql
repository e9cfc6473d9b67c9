WITH RECURSIVE needed AS MATERIALIZED (
    SELECT city_id, reading_date FROM ({{expected_days}})
    WHERE rainfall_mm + temp_max_c + temp_min_c + temp_mean_c IS NULL
), starts (city_id, start_date) AS (
    SELECT city_id, min(reading_date) FROM needed GROUP BY city_id
    UNION ALL
    SELECT city_id, min(reading_date) FROM starts JOIN needed USING (city_id)
    WHERE reading_date > start_date + 59 GROUP BY city_id
)
SELECT city_id, start_date, max(reading_date) AS end_date, count(*)::INTEGER AS n_needed,
       city_name, latitude, longitude
FROM starts JOIN needed USING (city_id) JOIN cities USING (city_id)
WHERE reading_date BETWEEN start_date AND start_date + 59
GROUP BY ALL
