WITH elements AS (
    SELECT payload_seq, city_id, unnest(range(n_days::BIGINT)) AS pos,
           unnest(daily->>'$.time[*]') AS day_text,
           unnest(daily->'$.wind_speed_max[*]') AS element
    FROM ({{parsed_responses}}) JOIN cities USING (city_name)
    WHERE http_status < 400
), speeds AS (
    SELECT DISTINCT ON (city_id, day_text) city_id, day_text,
           TRY_CAST(element::VARCHAR AS DECIMAL(4, 1)) AS wind_max_kmh
    FROM elements
    WHERE TRY_CAST(element::VARCHAR AS DOUBLE) >= 0 AND wind_max_kmh IS NOT NULL
    ORDER BY payload_seq DESC, pos DESC
)
SELECT readings.*, wind_max_kmh
FROM readings LEFT JOIN speeds
  ON speeds.city_id = readings.city_id AND day_text = reading_date::VARCHAR
