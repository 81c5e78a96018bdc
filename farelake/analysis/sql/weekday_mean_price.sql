SELECT destination, isodow(flight_date)::INTEGER AS weekday_no, dayname(flight_date) AS day_of_week,
       count(*) AS offers, avg(price) AS mean_price,
       avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_low,
       avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_high
FROM priced
WHERE flight_date IS NOT NULL
GROUP BY ALL
