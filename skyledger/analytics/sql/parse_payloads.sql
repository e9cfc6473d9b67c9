SELECT payload_seq, run_id, city_name, verdict, if(verdict = 'ok', n_days, NULL)::INTEGER AS n_days
FROM ({{parsed_responses}})
