WITH days AS (
    SELECT * FROM readings
    WHERE temp_mean_c IS NOT NULL AND rainfall_mm IS NOT NULL
      AND strftime(reading_date, '%m-%d') <> '02-29'
)
SELECT later.city_id, date_trunc('month', later.reading_date)::DATE AS reading_month,
       count(*)::INTEGER AS n_pairs,
       (round((sum(later.temp_mean_c) - sum(earlier.temp_mean_c)) * 100 / count(*)) / 100)
           ::DECIMAL(6, 2) AS temp_change_c,
       sum(later.rainfall_mm)::DECIMAL(16, 1) AS rainfall_mm,
       sum(earlier.rainfall_mm)::DECIMAL(16, 1) AS prior_rainfall_mm
FROM days AS later JOIN days AS earlier ON earlier.city_id = later.city_id
 AND earlier.reading_date = later.reading_date - INTERVAL 1 YEAR
GROUP BY 1, 2
