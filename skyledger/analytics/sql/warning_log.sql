SELECT ingest_seq, city_name, reading_date, temp_max_c, if(temp_max_c > 40, 'high', 'low') AS kind,
       'WARNING: ' || coalesce(city_name, 'None') || ' ' || coalesce(reading_date, 'None')
       || ': unusually ' || kind || ' temp_max_c (' || temp_max_c || ')' AS message
FROM ({{checked_records}})
WHERE valid AND temp_max_c NOT BETWEEN 15 AND 40
