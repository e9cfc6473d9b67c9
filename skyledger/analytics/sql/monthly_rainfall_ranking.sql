WITH ranks AS (
    SELECT city_name, date_trunc('month', reading_date)::DATE AS reading_month,
           count(*)::INTEGER AS n_days, sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
           rank() OVER (PARTITION BY reading_month ORDER BY sum(rainfall_mm) DESC) AS rainfall_rank
    FROM readings JOIN cities USING (city_id)
    WHERE rainfall_mm IS NOT NULL
    GROUP BY 1, 2
)
SELECT ranks.*, earlier.rainfall_rank - ranks.rainfall_rank AS places_gained
FROM ranks LEFT JOIN ranks AS earlier ON earlier.city_name = ranks.city_name
 AND earlier.reading_month = ranks.reading_month - INTERVAL 1 MONTH
