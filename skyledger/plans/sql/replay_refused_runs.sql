WITH names AS (
    SELECT city_name FROM cities UNION
    SELECT city_name FROM city_config
    WHERE length(city_name) <= 50 AND TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) IS NOT NULL
      AND TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) IS NOT NULL
), judged AS (
    SELECT run_id, ingest_seq, city_name, day,
           bool_and(storable) OVER run AS loaded_at_first,
           bool_and(coalesce(city_name IN (FROM names), false) AND day IS NOT NULL
                    AND high + low + mean + rain IS NOT NULL) OVER run AS loads
    FROM ({{checked_records}}) WHERE valid
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, if(loads, 'loaded', 'refused') AS status, count(*) FILTER (loads) AS rows_loaded,
       count(*) FILTER (loads AND ingest_seq = newest) AS n_written
FROM (SELECT *, max(ingest_seq) OVER (PARTITION BY city_name, day, loads) AS newest FROM judged)
WHERE NOT loaded_at_first
GROUP BY run_id, loads
