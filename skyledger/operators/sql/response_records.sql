-- One raw record per day of each sound response.
SELECT payload_seq, pos::INTEGER AS pos, run_id, run_kind, verdict, city_name,
       days[pos + 1] AS reading_date,
       highs[pos + 1]::DOUBLE AS temp_max_c, lows[pos + 1]::DOUBLE AS temp_min_c,
       means[pos + 1]::DOUBLE AS temp_mean_c, rains[pos + 1]::DOUBLE AS rainfall_mm
FROM (
    SELECT *, unnest(range(len(days))) AS pos
    FROM (
        SELECT payload_seq, run_id, run_kind, verdict, city_name, daily->>'$.time[*]' AS days,
               daily->>'$.temperature_2m_max[*]' AS highs,
               daily->>'$.temperature_2m_min[*]' AS lows,
               daily->>'$.temperature_2m_mean[*]' AS means,
               daily->>'$.precipitation_sum[*]' AS rains
        FROM ({{parsed_responses}})
        WHERE load_verdict = 'ok'
    )
)
