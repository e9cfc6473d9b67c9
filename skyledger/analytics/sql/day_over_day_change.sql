SELECT city_name, reading_date, temp_mean_c, prev_day_temp_c,
       temp_change_c::DECIMAL(5, 1) AS temp_change_c
FROM ({{reading_trends}})
