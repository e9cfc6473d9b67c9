WITH loaded AS (SELECT *, ingest_seq AS load_order FROM ({{loadable_records}})),
earlier AS (WITH series AS (FROM readings) {{series_trends}}),
later AS (WITH series AS ({{upserted}}) {{series_trends}})
SELECT city_id, reading_date, later.temp_mean_c, later.temp_7day_avg_c,
       earlier.temp_7day_avg_c AS old_avg_c, earlier.city_id IS NULL AS is_new
FROM later LEFT JOIN earlier USING (city_id, reading_date)
WHERE is_new OR later.temp_mean_c IS DISTINCT FROM earlier.temp_mean_c
   OR later.temp_7day_avg_c IS DISTINCT FROM old_avg_c
