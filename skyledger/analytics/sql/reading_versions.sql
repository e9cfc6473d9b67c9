WITH marked AS (
    SELECT *, [high, low, mean, rain] IS DISTINCT FROM lag([high, low, mean, rain])
              OVER (PARTITION BY city_id, day ORDER BY ingest_seq) AS opens
    FROM ({{checked_records}})
    WHERE valid AND storable
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id, day ORDER BY ingest_seq)
              AS version
    FROM marked
)
SELECT city_id, day AS reading_date, version, high AS temp_max_c, low AS temp_min_c,
       mean AS temp_mean_c, rain AS rainfall_mm, min(ingest_seq) AS from_seq,
       lead(from_seq) OVER (PARTITION BY city_id, day ORDER BY version) AS to_seq,
       count(*) AS n_records
FROM numbered
GROUP BY city_id, day, version, high, low, mean, rain
