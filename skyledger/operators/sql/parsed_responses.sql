-- Each distinct response with its member `daily` and its verdict. For a load, the elements of
-- `time` need not be strings.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_payloads
), members AS (
    SELECT *, document->'daily' AS daily, json_array_length(document->'daily'->'time') AS n_days
    FROM documents
)
SELECT *, CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
    WHEN json_type(daily->'time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
    WHEN n_days > 0 AND list_bool_or([
             coalesce(json_array_length(measure), 0) < n_days
             OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                                 json_type(measure, '$[*]'))
             FOR measure IN [daily->'temperature_2m_max', daily->'temperature_2m_min',
                             daily->'temperature_2m_mean', daily->'precipitation_sum']
         ]) THEN 'bad_measures'
    ELSE 'ok' END AS load_verdict,
    if(load_verdict IN ('bad_measures', 'ok')
       AND NOT list_has_all(['VARCHAR', 'NULL'], json_type(daily, '$.time[*]')),
       'no_time', load_verdict) AS verdict
FROM members
