WITH used AS (
    SELECT *, CASE WHEN temp_max_c > 40 THEN 'high' WHEN temp_max_c < 15 THEN 'low' END AS kind,
           arg_max(temp_max_c, ingest_seq) OVER (PARTITION BY city_name, reading_date) AS latest
    FROM ({{checked_records}})
    WHERE valid AND city_name IS NOT NULL AND reading_date IS NOT NULL
)
SELECT city_name, reading_date, kind, min(ingest_seq) AS first_seq, count(*) AS n_warnings,
       latest AS latest_temp_max_c, if(kind = 'high', latest <= 40, latest >= 15) AS cleared
FROM used
WHERE kind IS NOT NULL
GROUP BY city_name, reading_date, kind, latest
