SELECT own.city_id, own.reading_date, own.temp_mean_c, count(other.temp_mean_c) AS n_neighbours,
       median(other.temp_mean_c::DECIMAL(5, 2)) AS neighbour_median_c,
       (own.temp_mean_c - neighbour_median_c)::DECIMAL(6, 2) AS deviation_c
FROM ({{city_distances}}) JOIN readings AS own USING (city_id)
JOIN readings AS other ON other.city_id = neighbour_id AND other.reading_date = own.reading_date
WHERE distance_km <= 50 AND own.city_id <> neighbour_id
GROUP BY 1, 2, 3
HAVING n_neighbours >= 3 AND abs(deviation_c) > 5
