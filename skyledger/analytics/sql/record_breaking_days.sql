WITH days (city_id, kind, reading_date, value) AS (
    SELECT city_id, 'heat', reading_date, temp_max_c FROM readings
    UNION ALL SELECT city_id, 'rain', reading_date, rainfall_mm FROM readings
), records AS (
    SELECT *, max(value) OVER (PARTITION BY city_id, kind ORDER BY reading_date
                               ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS old_record
    FROM days
    QUALIFY value > old_record
)
SELECT *, (SELECT min(reading_date) FROM days
           WHERE city_id = records.city_id AND kind = records.kind AND value = old_record)
          AS old_record_date
FROM records
