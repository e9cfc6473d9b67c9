SELECT *, median(abs(anomaly_c)::DECIMAL(7, 3)) OVER (PARTITION BY city_id, month(reading_date))
              AS spread_c,
       n_values >= 20 AND spread_c > 0 AND abs(anomaly_c) > 5 * spread_c AS is_outlier
FROM (
    SELECT city_id, reading_date, temp_mean_c, count(*) OVER season AS n_values,
           median(temp_mean_c::DECIMAL(5, 2)) OVER season AS normal_c,
           (temp_mean_c - normal_c)::DECIMAL(6, 2) AS anomaly_c
    FROM readings
    WHERE temp_mean_c IS NOT NULL
    WINDOW season AS (PARTITION BY city_id, month(reading_date))
)
