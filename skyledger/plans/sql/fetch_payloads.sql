WITH answers AS (
    SELECT DISTINCT ON (city_name) * FROM api_payloads
    WHERE start_date = DATE '2026-01-19' AND end_date = DATE '2026-01-19'
    ORDER BY payload_seq DESC
)
SELECT city_name, DATE '2026-01-19' AS request_date, http_status, body,
       coalesce(http_status < 400, false) AS ok
FROM cities LEFT JOIN answers USING (city_name)
