SELECT city_id, city_name, readings.* EXCLUDE (city_id)
FROM readings JOIN cities USING (city_id)
WHERE reading_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
