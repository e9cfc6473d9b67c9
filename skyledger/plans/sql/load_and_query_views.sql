WITH loaded AS (SELECT *, ingest_seq AS load_order FROM ({{loadable_records}})),
series AS ({{upserted}})
SELECT city_name, max(reading_date) AS latest_date,
       last(temp_7day_avg_c ORDER BY reading_date) AS temp_7day_avg_c,
       last(temp_change_c ORDER BY reading_date)::DECIMAL(5, 1) AS temp_change_c,
       sum(rainfall_mm)::DECIMAL(16, 1) AS total_rainfall_mm,
       rank() OVER (ORDER BY sum(rainfall_mm) DESC NULLS FIRST) AS rainfall_rank,
       max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm
FROM ({{series_trends}}) JOIN cities USING (city_id)
GROUP BY city_name
