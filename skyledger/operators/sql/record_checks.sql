-- The rows of `delivered` with what validation and the readings table make of them.
SELECT *, city_id IS NOT NULL AND day IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
          AND mean IS NOT NULL AND rain IS NOT NULL AS storable
FROM (
    SELECT delivered.*, city_id,
           CASE WHEN NOT coalesce(isfinite(temp_max_c) AND isfinite(temp_min_c)
                                  AND isfinite(temp_mean_c) AND isfinite(rainfall_mm), false)
                    THEN 'missing_value'
                WHEN temp_min_c > temp_max_c THEN 'inverted_range'
                WHEN rainfall_mm < 0 THEN 'negative_rainfall' END AS broken,
           broken IS NULL AS valid,
           CASE WHEN regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND reading_date >= '0001' THEN TRY_CAST(reading_date AS DATE) END AS day,
           TRY_CAST(temp_max_c::VARCHAR AS DECIMAL(4, 1)) AS high,
           TRY_CAST(temp_min_c::VARCHAR AS DECIMAL(4, 1)) AS low,
           TRY_CAST(temp_mean_c::VARCHAR AS DECIMAL(4, 1)) AS mean,
           TRY_CAST(rainfall_mm::VARCHAR AS DECIMAL(6, 1)) AS rain
    FROM delivered LEFT JOIN cities USING (city_name)
)
