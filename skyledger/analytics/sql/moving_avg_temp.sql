SELECT city_name, reading_date, temp_mean_c, temp_7day_avg_c FROM ({{reading_trends}})
