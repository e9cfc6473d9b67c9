WITH series AS ({{latest_days}})
SELECT city_id, reading_date, temp_mean_c, temp_7day_avg_c,
       temp_change_c::DECIMAL(5, 1) AS temp_change_c
FROM ({{series_trends}})
