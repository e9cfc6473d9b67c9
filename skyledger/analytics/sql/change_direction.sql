SELECT city_name, reading_date::VARCHAR AS reading_date,
       temp_change_c::DECIMAL(5, 1) AS temp_change_c,
       if(temp_change_c > 0, 'warming', 'cooling') AS direction
FROM ({{reading_trends}})
WHERE temp_change_c IS NOT NULL
