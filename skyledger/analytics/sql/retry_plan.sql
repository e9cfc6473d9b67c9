SELECT city_name, start_date, end_date, count(*) AS n_attempts, max(fetched_at) AS last_fetched_at,
       last(verdict ORDER BY payload_seq) AS last_verdict, latitude, longitude
FROM ({{parsed_responses}}) LEFT JOIN cities USING (city_name)
WHERE city_name IS NOT NULL
GROUP BY ALL
HAVING bool_and(verdict <> 'ok')
