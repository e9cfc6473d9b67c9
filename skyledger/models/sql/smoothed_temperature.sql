WITH RECURSIVE steps AS MATERIALIZED (
    SELECT city_id, reading_date, temp_mean_c::DOUBLE AS mean,
           row_number() OVER (PARTITION BY city_id ORDER BY reading_date) AS step
    FROM readings WHERE temp_mean_c IS NOT NULL
), smoothed (city_id, reading_date, step, level_c, slope) AS (
    SELECT city_id, reading_date, step, mean, 0::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.city_id, steps.reading_date, steps.step,
           0.3 * mean + 0.7 * (level_c + slope) AS new_level,
           0.1 * (new_level - level_c) + 0.9 * slope
    FROM smoothed JOIN steps ON steps.city_id = smoothed.city_id AND steps.step = smoothed.step + 1
)
SELECT city_id, reading_date, level_c, level_c + slope AS next_c FROM smoothed
