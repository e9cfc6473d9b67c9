SELECT to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS window_start,
       coalesce(broken, if(temp_max_c BETWEEN 15 AND 40, 'clean', 'warned')) AS outcome,
       count(*) AS n_records
FROM ({{checked_records}})
GROUP BY 1, 2
