SELECT list_pos, run_kind, city_name, latitude, longitude,
       (DATE '2026-07-09' - days)::VARCHAR AS start_date, '2026-07-08' AS end_date,
       'temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum'
           AS daily_fields,
       'Asia/Singapore' AS timezone
FROM city_config, (VALUES ('daily', 1), ('backfill', 60)) AS jobs (run_kind, days)
WHERE city_name IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
