SELECT ingest_seq, city_name, reading_date, temp_max_c, temp_min_c, temp_mean_c, rainfall_mm,
       valid AS is_valid,
       CASE WHEN isfinite(temp_max_c) IS NOT TRUE THEN 'missing value for temp_max_c'
            WHEN isfinite(temp_min_c) IS NOT TRUE THEN 'missing value for temp_min_c'
            WHEN isfinite(temp_mean_c) IS NOT TRUE THEN 'missing value for temp_mean_c'
            WHEN isfinite(rainfall_mm) IS NOT TRUE THEN 'missing value for rainfall_mm'
            WHEN temp_min_c > temp_max_c
                THEN 'temp_min_c (' || temp_min_c || ') > temp_max_c (' || temp_max_c || ')'
            WHEN rainfall_mm < 0 THEN 'negative rainfall_mm (' || rainfall_mm || ')' END AS reason
FROM ({{checked_records}})
