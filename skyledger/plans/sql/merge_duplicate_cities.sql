SELECT coalesce(survivor, readings.city_id) AS city_id, readings.* EXCLUDE (city_id),
       readings.city_id AS source_city_id
FROM readings LEFT JOIN (
    SELECT city_id AS member, min(city_id) OVER (PARTITION BY latitude, longitude) AS survivor
    FROM cities
) ON member = readings.city_id
QUALIFY row_number() OVER (PARTITION BY coalesce(survivor, readings.city_id), reading_date
                           ORDER BY loaded_at DESC, readings.city_id) = 1
