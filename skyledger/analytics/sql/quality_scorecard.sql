SELECT coalesce(city_name, '') AS city_name,
       date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetch_month,
       count(*) AS n_records, count(*) FILTER (broken = 'missing_value') AS n_missing,
       count(*) FILTER (broken = 'inverted_range') AS n_inverted,
       count(*) FILTER (broken = 'negative_rainfall') AS n_negative_rain,
       count(*) FILTER (valid) AS n_valid,
       count(*) FILTER (valid AND temp_max_c NOT BETWEEN 15 AND 40) AS n_warned,
       count(broken) / count(*) AS reject_rate
FROM ({{checked_records}})
GROUP BY 1, 2
