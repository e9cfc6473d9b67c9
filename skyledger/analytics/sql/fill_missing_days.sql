WITH known AS (
    SELECT city_id, reading_date AS day, (temp_mean_c * 10)::BIGINT AS tenths
    FROM readings WHERE temp_mean_c IS NOT NULL
)
SELECT days.city_id, reading_date,
       CASE WHEN a.day = b.day THEN days.temp_mean_c
            WHEN b.day - a.day <= 8 THEN (round(
                (a.tenths * (b.day - reading_date) + b.tenths * (reading_date - a.day))
                / (b.day - a.day)) / 10)::DECIMAL(4, 1) END AS temp_mean_c,
       CASE WHEN a.day = b.day THEN 'observed' WHEN b.day - a.day <= 8 THEN 'interpolated'
            ELSE 'missing' END AS source
FROM ({{expected_days}}) AS days
ASOF LEFT JOIN known AS a ON a.city_id = days.city_id AND a.day <= reading_date
ASOF LEFT JOIN known AS b ON b.city_id = days.city_id AND b.day >= reading_date
WHERE reading_date <= last_date
