-- Per city and date, the last valid and storable raw record, rounded.
SELECT DISTINCT ON (city_id, day) city_id, city_name, day AS reading_date, high AS temp_max_c,
       mean AS temp_mean_c, rain AS rainfall_mm
FROM ({{checked_records}})
WHERE valid AND storable
ORDER BY ingest_seq DESC
