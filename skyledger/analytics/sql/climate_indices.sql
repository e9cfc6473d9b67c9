SELECT city_id, year(reading_date)::INTEGER AS year, count(*) AS n_days,
       count(*) FILTER (temp_min_c < 0) AS n_frost_days,
       count(*) FILTER (temp_max_c > 25) AS n_summer_days,
       count(*) FILTER (temp_min_c > 20) AS n_tropical_nights,
       count(*) FILTER (rainfall_mm >= 20) AS n_very_heavy_rain_days,
       max(rain_5d_mm)::DECIMAL(16, 1) AS wettest_5_days_mm,
       (round(avg(rainfall_mm * 10) FILTER (rainfall_mm >= 1)) / 10)::DECIMAL(6, 1)
           AS mm_per_wet_day,
       (round(avg((temp_max_c * 10)::INTEGER - (temp_min_c * 10)::INTEGER)) / 10)::DECIMAL(5, 1)
           AS mean_range_c
FROM (
    SELECT *, sum(rainfall_mm) OVER (PARTITION BY city_id ORDER BY reading_date
                                     RANGE INTERVAL 4 DAYS PRECEDING) AS rain_5d_mm
    FROM readings
)
GROUP BY 1, 2
