WITH changes AS (
    SELECT city_name, abs(day.temp_mean_c::DECIMAL(5, 1) - eve.temp_mean_c) AS change
    FROM readings AS day JOIN cities USING (city_id)
    JOIN readings AS eve ON eve.city_id = day.city_id AND eve.reading_date = day.reading_date - 1
    WHERE change IS NOT NULL
)
SELECT city_name, count(*) AS n_changes,
       (round(sum(change) * 1000 / count(*)) / 1000)::DECIMAL(7, 3) AS mean_change_c,
       max(change)::DECIMAL(5, 1) AS max_change_c, count(*) FILTER (change >= 5) AS n_big_swings,
       rank() OVER (ORDER BY mean_change_c DESC) AS volatility_rank
FROM changes
GROUP BY city_name
