SELECT destination, factor, category, count(*) AS offers, avg(price) AS mean_price, median(price) AS median_price
FROM categories
WHERE factor NOT IN ('layover_airport', 'lead_week')
GROUP BY ALL
