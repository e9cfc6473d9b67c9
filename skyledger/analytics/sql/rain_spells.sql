WITH days AS (
    SELECT *, if(rainfall_mm >= 1, 'wet', 'dry') AS kind FROM readings WHERE rainfall_mm IS NOT NULL
)
SELECT city_id, start_date, max(reading_date) AS end_date, kind, count(*)::INTEGER AS n_days,
       sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
       rank() OVER (PARTITION BY city_id, kind ORDER BY count(*) DESC) = 1 AS is_longest
FROM ({{streak_days}})
GROUP BY city_id, start_date, kind
