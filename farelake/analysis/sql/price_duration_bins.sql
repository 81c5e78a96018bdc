SELECT destination, is_direct, (30 * floor(duration / 30))::BIGINT AS duration_from,
       (50 * floor(price / 50))::BIGINT AS price_from, count(*) AS offers, avg(price) AS mean_price
FROM priced
WHERE duration IS NOT NULL AND is_direct IS NOT NULL
GROUP BY ALL
