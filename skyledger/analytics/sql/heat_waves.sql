WITH thresholds AS (
    SELECT city_id, list(temp_max_c ORDER BY temp_max_c)[(9 * count(*) + 9) // 10] AS threshold_c
    FROM readings WHERE temp_max_c IS NOT NULL GROUP BY city_id
), days AS (
    SELECT *, NULL AS kind FROM readings JOIN thresholds USING (city_id)
    WHERE temp_max_c > threshold_c
)
SELECT city_id, start_date, max(reading_date) AS end_date, count(*)::INTEGER AS n_days, threshold_c,
       max(temp_max_c) AS peak_c, (sum(temp_max_c) - sum(threshold_c))::DECIMAL(16, 1) AS excess_c
FROM ({{streak_days}})
GROUP BY city_id, start_date, threshold_c
HAVING n_days >= 3
