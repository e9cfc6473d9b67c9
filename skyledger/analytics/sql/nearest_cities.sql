SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY round(distance_km * 1000), neighbour_id)
           ::INTEGER AS place,
       neighbour_id, distance_km
FROM ({{city_distances}})
WHERE city_id <> neighbour_id
QUALIFY place <= 5
