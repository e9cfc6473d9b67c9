WITH failures AS (
    SELECT *, coalesce(http_status::VARCHAR, 'timeout') AS error_kind,
           epoch_us(fetched_at)
           - lag(epoch_us(fetched_at)) OVER (PARTITION BY http_status ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT * FROM api_payloads WHERE http_status IS NULL OR http_status >= 400)
), grouped AS (
    SELECT *, max(fetched_at) FILTER (pause IS NULL OR pause > 1800000000)
              OVER (PARTITION BY error_kind ORDER BY fetched_at) AS first_at
    FROM failures
)
SELECT error_kind, first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
       count(DISTINCT run_id) AS n_runs, count(DISTINCT city_name) AS n_cities
FROM grouped
GROUP BY error_kind, first_at
