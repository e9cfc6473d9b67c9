WITH days AS (SELECT *, NULL AS kind FROM ({{expected_days}}) WHERE loaded_at IS NULL)
SELECT city_id, start_date AS gap_start, max(reading_date) AS gap_end, count(*)::INTEGER AS n_days,
       bool_or(reading_date = horizon) AS is_open
FROM ({{streak_days}})
GROUP BY city_id, start_date
