WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY reading_date, city_id) AS id
    FROM readings JOIN cities USING (city_id)
    WHERE rainfall_mm >= 20 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM ({{city_distances}}) JOIN heavy AS a USING (city_id)
    JOIN heavy AS b ON b.city_id = neighbour_id AND abs(a.reading_date - b.reading_date) <= 1
    WHERE distance_km <= 50
), reached (id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id
)
SELECT min(reading_date) AS start_date, arg_min(city_id, id) AS first_city_id,
       max(reading_date) AS end_date, count(*) AS n_readings, count(DISTINCT city_id) AS n_cities,
       sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm, max(rainfall_mm) AS peak_rainfall_mm
FROM heavy JOIN (SELECT id, min(origin) AS first_id FROM reached GROUP BY id) USING (id)
GROUP BY first_id
