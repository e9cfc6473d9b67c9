SELECT payload_seq, city_name, len(requested)::INTEGER AS n_requested,
       len(returned)::INTEGER AS n_returned,
       len([day FOR day IN requested IF NOT list_contains(returned, day)])::INTEGER AS n_missing,
       len([day FOR day IN returned IF list_contains(requested, day) IS NOT TRUE])::INTEGER
           AS n_unexpected,
       len([day FOR day, i IN returned
            IF list_contains(requested, day) AND list_position(returned, day) < i])::INTEGER
           AS n_repeated
FROM (
    SELECT *, daily->>'$.time[*]' AS returned,
           [(start_date + n::INTEGER)::VARCHAR FOR n IN range(end_date - start_date + 1)]
               AS requested
    FROM ({{parsed_responses}})
    WHERE http_status < 400 AND json_type(daily->'time') = 'ARRAY'
)
WHERE n_missing + n_unexpected + n_repeated > 0
