WITH entries AS (
    SELECT list_pos, city_name, TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS north,
           TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS east
    FROM city_config ANTI JOIN cities USING (city_name)
    WHERE length(city_name) <= 50 AND north IS NOT NULL AND east IS NOT NULL
    QUALIFY list_pos = min(list_pos) OVER (PARTITION BY city_name)
)
SELECT * FROM cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY list_pos),
       city_name, north, east, TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM entries
