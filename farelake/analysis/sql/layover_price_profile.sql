SELECT destination, coalesce(layover_airport, 'N/A') AS layover_airport,
       floor(layover_duration / 60)::INTEGER AS layover_hours, count(*) AS offers, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price, avg(layover_duration) AS mean_layover
FROM priced
WHERE layover_duration IS NOT NULL
GROUP BY ALL
