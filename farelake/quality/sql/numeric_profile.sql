SELECT folder, column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (
    SELECT folder, unnest(['price', 'duration', 'layover_duration', 'distance_km']) AS column_name,
           unnest([price, duration, layover_duration, distance_km]) AS v
    FROM flights
)
GROUP BY ALL
