SELECT a.city_id AS city_id_a, b.city_id AS city_id_b, count(*) AS n_days,
       nullif(corr(a.temp_mean_c, b.temp_mean_c), 'NaN') AS correlation,
       (round((sum(a.temp_mean_c) - sum(b.temp_mean_c)) * 100 / count(*)) / 100)::DECIMAL(6, 2)
           AS mean_offset_c
FROM ({{city_distances}}) JOIN readings AS a USING (city_id)
JOIN readings AS b ON b.city_id = neighbour_id AND b.reading_date = a.reading_date
WHERE distance_km <= 50 AND a.city_id < b.city_id
  AND a.temp_mean_c IS NOT NULL AND b.temp_mean_c IS NOT NULL
GROUP BY 1, 2
HAVING n_days >= 30
