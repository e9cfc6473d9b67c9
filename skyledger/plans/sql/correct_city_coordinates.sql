WITH corrections AS (
    SELECT DISTINCT ON (city_name) city_name, latitude::VARCHAR::DECIMAL(9, 6) AS north,
           longitude::VARCHAR::DECIMAL(9, 6) AS east
    FROM city_config
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY list_pos DESC
)
SELECT city_id, city_name, coalesce(north, latitude) AS latitude,
       coalesce(east, longitude) AS longitude, created_at,
       coalesce(north <> cities.latitude OR east <> cities.longitude, false) AS changed
FROM cities LEFT JOIN corrections USING (city_name)
