WITH findings (source_table, row_id, rule) AS (
    SELECT 'city_config', list_pos, unnest([
        if(city_name IS NULL, 'name_null', NULL),
        if(length(city_name) > 50, 'name_too_long', NULL),
        if(city_name IS NOT NULL AND list_pos > first_pos, 'name_repeated', NULL),
        if(isfinite(latitude) AND isfinite(longitude), NULL, 'coordinate_missing'),
        if(list_bool_or([isfinite(x) AND TRY_CAST(x::VARCHAR AS DECIMAL(9, 6)) IS NULL
                         FOR x IN [latitude, longitude]]), 'coordinate_overflow', NULL)])
    FROM (SELECT *, min(list_pos) OVER (PARTITION BY city_name) AS first_pos FROM city_config)
    UNION ALL
    SELECT 'raw_records', ingest_seq, unnest([
        if(city_id IS NULL, 'unknown_city', NULL),
        if(day IS NULL, 'bad_date', NULL),
        if(isfinite(temp_max_c) AND high IS NULL OR isfinite(temp_min_c) AND low IS NULL
           OR isfinite(temp_mean_c) AND mean IS NULL OR isfinite(rainfall_mm) AND rain IS NULL,
           'measure_overflow', NULL),
        if(city_name || reading_date IS NOT NULL AND ingest_seq > first_seq, 'key_repeated', NULL)])
    FROM (
        SELECT *, min(ingest_seq) OVER (PARTITION BY run_id, city_name, reading_date) AS first_seq
        FROM ({{checked_records}})
    )
)
SELECT * FROM findings WHERE rule IS NOT NULL
