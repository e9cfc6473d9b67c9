WITH records AS (
    SELECT * FROM ({{checked_response_records}}) WHERE run_kind = 'daily'
), findings AS (
    SELECT run_id, NULL AS valid, CASE WHEN load_verdict <> 'ok' THEN
           format('{}: response {}, HTTP status {}', load_verdict, payload_seq,
                  coalesce(http_status::VARCHAR, 'none')) END AS cause
    FROM ({{parsed_responses}})
    WHERE run_kind = 'daily'
    UNION ALL
    SELECT run_id, valid, {{refusal_cause}} FROM records
)
{{run_outcomes}}
