SELECT destination, airlines, count(price) AS n, avg(price) AS mean_price, stddev_samp(price) AS std_price,
       min(price) AS min_price, quantile_cont(price, 0.25) AS q1, median(price) AS median_price,
       quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM routed
WHERE airlines IS NOT NULL
GROUP BY ALL
