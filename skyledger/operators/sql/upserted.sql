-- The readings after the checked records in `loaded` have been written in `load_order`.
SELECT DISTINCT ON (city_id, reading_date) * EXCLUDE (load_order)
FROM (
    SELECT *, NULL AS load_order FROM readings
    UNION ALL
    SELECT city_id, day, high, low, mean, rain, TIMESTAMPTZ '2026-07-01 00:00:00+00', load_order
    FROM loaded
)
ORDER BY load_order DESC NULLS LAST
