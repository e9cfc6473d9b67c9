-- The rows of `series` with their seven-row average and their change from the row before.
SELECT *,
       (round(sum(temp_mean_c * 10) OVER week / nullif(count(temp_mean_c) OVER week, 0)) / 10)
           ::DECIMAL(4, 1) AS temp_7day_avg_c,
       lag(temp_mean_c) OVER week AS prev_day_temp_c,
       temp_mean_c::DECIMAL(5, 1) - prev_day_temp_c AS temp_change_c
FROM series
WINDOW week AS (PARTITION BY city_id ORDER BY reading_date ROWS 6 PRECEDING)
