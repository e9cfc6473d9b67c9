SELECT city_id, n_years, mean_peak - 0.5772156649 * scale_mm AS location_mm, scale_mm,
       location_mm - scale_mm * ln(-ln(1 - 1 / 10)) AS level_10y_mm,
       location_mm - scale_mm * ln(-ln(1 - 1 / 50)) AS level_50y_mm
FROM (
    SELECT city_id, count(*)::INTEGER AS n_years, avg(peak) AS mean_peak,
           stddev_samp(peak) * sqrt(6) / pi() AS scale_mm
    FROM (
        SELECT city_id, max(rainfall_mm) AS peak FROM readings
        GROUP BY city_id, year(reading_date) HAVING count(rainfall_mm) >= 300
    )
    GROUP BY city_id HAVING count(*) >= 3
)
