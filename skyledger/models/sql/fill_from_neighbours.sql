WITH offsets AS (
    SELECT a.city_id, neighbour_id, distance_km,
           avg(a.temp_mean_c::DOUBLE - b.temp_mean_c) AS offset_c
    FROM ({{city_distances}}) JOIN readings AS a USING (city_id)
    JOIN readings AS b ON b.city_id = neighbour_id AND b.reading_date = a.reading_date
    WHERE a.city_id <> neighbour_id AND distance_km <= 100
    GROUP BY 1, 2, 3
    HAVING count(a.temp_mean_c::DOUBLE - b.temp_mean_c) >= 30
), holes AS (
    SELECT city_id, reading_date FROM ({{expected_days}})
    WHERE reading_date <= last_date AND temp_mean_c IS NULL
), offers AS (
    SELECT holes.city_id, holes.reading_date, other.temp_mean_c + offset_c AS offer_c
    FROM holes JOIN offsets USING (city_id)
    JOIN readings AS other ON other.city_id = neighbour_id AND other.reading_date = holes.reading_date
    WHERE other.temp_mean_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY holes.city_id, holes.reading_date
                               ORDER BY round(distance_km * 1000), neighbour_id) <= 5
)
SELECT city_id, reading_date, count(offer_c) AS n_neighbours, avg(offer_c) AS estimated_mean_c,
       if(count(offer_c) > 0, 'filled', 'unfilled') AS status
FROM holes LEFT JOIN offers USING (city_id, reading_date)
GROUP BY 1, 2
