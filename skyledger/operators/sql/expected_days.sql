-- Every date from each city's first reading to the newest of any city, with its reading if any.
SELECT * FROM (
    SELECT city_id, first_date + unnest(range(horizon - first_date + 1))::INTEGER AS reading_date,
           last_date, horizon
    FROM (
        SELECT city_id, min(reading_date) AS first_date, max(reading_date) AS last_date,
               max(last_date) OVER () AS horizon
        FROM readings GROUP BY city_id
    )
) LEFT JOIN readings USING (city_id, reading_date)
