-- The rows of `days` with the first date of their stretch of consecutive days of one `kind`.
SELECT *, max(reading_date) FILTER (opens) OVER (PARTITION BY city_id ORDER BY reading_date)
          AS start_date
FROM (
    SELECT *, lag(reading_date) OVER series IS DISTINCT FROM reading_date - 1
              OR lag(kind) OVER series IS DISTINCT FROM kind AS opens
    FROM days
    WINDOW series AS (PARTITION BY city_id ORDER BY reading_date)
)
