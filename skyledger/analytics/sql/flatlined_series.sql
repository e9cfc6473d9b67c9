WITH days AS (
    SELECT *, [temp_max_c, temp_min_c, temp_mean_c] AS kind FROM readings WHERE list_count(kind) = 3
)
SELECT city_id, start_date, max(reading_date) AS end_date, count(*)::INTEGER AS n_days,
       temp_max_c, temp_min_c, temp_mean_c
FROM ({{streak_days}})
GROUP BY ALL
HAVING count(*) >= 5
