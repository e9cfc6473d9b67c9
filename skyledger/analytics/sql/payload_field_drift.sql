WITH used AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, daily,
           count(*) OVER (PARTITION BY fetch_date) AS n_used
    FROM ({{parsed_responses}})
    WHERE http_status < 400 AND json_type(daily) = 'OBJECT'
)
SELECT fetch_date, field, count(*) AS n_payloads, n_used - count(*) AS n_without,
       field IN ('time', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean',
                 'precipitation_sum') AS is_expected
FROM (SELECT fetch_date, n_used, unnest(list_distinct(json_keys(daily))) AS field FROM used)
GROUP BY fetch_date, field, n_used
