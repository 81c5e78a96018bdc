SELECT destination, airlines, lead_days AS days_until_flight, count(price) AS offers, avg(price) AS mean_price
FROM routed
WHERE airlines IS NOT NULL AND lead_days IS NOT NULL
GROUP BY ALL
