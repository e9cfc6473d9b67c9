WITH findings AS (SELECT run_id, valid, {{refusal_cause}} AS cause FROM ({{checked_records}}))
{{run_outcomes}}
