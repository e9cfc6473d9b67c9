WITH pairs AS (
    SELECT day.city_id, day.reading_date, past.temp_mean_c * 10 AS tenths, past.rainfall_mm,
           day.reading_date - past.reading_date < 7 AS in_week
    FROM readings AS day JOIN readings AS past ON past.city_id = day.city_id
     AND past.reading_date BETWEEN day.reading_date - 29 AND day.reading_date
)
SELECT city_id, reading_date,
       (count(tenths) FILTER (in_week))::INTEGER AS n_7d,
       (round(sum(tenths) FILTER (in_week) / n_7d) / 10)::DECIMAL(4, 1) AS avg_7d_c,
       (sum(rainfall_mm) FILTER (in_week))::DECIMAL(16, 1) AS rain_7d_mm,
       count(tenths)::INTEGER AS n_30d,
       (round(sum(tenths) / n_30d) / 10)::DECIMAL(4, 1) AS avg_30d_c,
       sum(rainfall_mm)::DECIMAL(16, 1) AS rain_30d_mm
FROM pairs
GROUP BY city_id, reading_date
