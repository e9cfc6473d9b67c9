WITH panels AS (
    SELECT n // 4 AS panel, list(city_name ORDER BY n) AS names
    FROM (SELECT city_name, row_number() OVER (ORDER BY city_name) - 1 AS n FROM cities)
    GROUP BY ALL
)
SELECT panel, reading_date::VARCHAR AS reading_date,
       names[1] AS city_1, names[2] AS city_2, names[3] AS city_3, names[4] AS city_4,
       min(temp_7day_avg_c) FILTER (city_name = names[1]) AS avg_1,
       min(temp_7day_avg_c) FILTER (city_name = names[2]) AS avg_2,
       min(temp_7day_avg_c) FILTER (city_name = names[3]) AS avg_3,
       min(temp_7day_avg_c) FILTER (city_name = names[4]) AS avg_4
FROM (SELECT *, unnest(names) AS city_name FROM panels) JOIN ({{reading_trends}}) USING (city_name)
GROUP BY ALL
