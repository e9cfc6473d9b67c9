SELECT city_name,
       CASE WHEN city_id IS NULL THEN 'not_stored'
            WHEN count(list_pos) = 0 THEN 'not_listed'
            WHEN bool_or(
                TRY_CAST(entry.latitude::VARCHAR AS DECIMAL(9, 6)) IS DISTINCT FROM city.latitude OR
                TRY_CAST(entry.longitude::VARCHAR AS DECIMAL(9, 6)) IS DISTINCT FROM city.longitude)
                THEN 'moved'
            WHEN count(list_pos) > 1 THEN 'listed_twice' END AS drift,
       city_id, count(list_pos) AS n_entries
FROM city_config AS entry FULL JOIN cities AS city USING (city_name)
WHERE city_name IS NOT NULL
GROUP BY city_name, city_id
HAVING drift IS NOT NULL
