WITH deliveries AS (
    SELECT *, [temp_max_c, temp_min_c, temp_mean_c, rainfall_mm] AS measures,
           first(measures) OVER newest_first AS final
    FROM ({{checked_records}})
    WHERE valid AND city_name IS NOT NULL AND day IS NOT NULL
    WINDOW newest_first AS (PARTITION BY city_name, day ORDER BY ingest_seq DESC)
    QUALIFY row_number() OVER newest_first > 1
)
SELECT least(greatest((make_timestamp(epoch_us(fetched_at)) + INTERVAL 8 HOUR)::DATE - day, 0), 61)
           ::INTEGER AS age_days,
       count(*) AS n_compared, count(*) FILTER (measures <> final) AS n_revised,
       avg(abs(temp_mean_c - final[3])) AS mean_abs_change_c
FROM deliveries
GROUP BY 1
