SELECT *, offers / sum(offers) OVER (PARTITION BY destination, departure_hour) AS share
FROM (
    SELECT destination, departure_hour, (25 * floor(price / 25))::BIGINT AS price_from, count(*) AS offers
    FROM priced
    WHERE departure_hour IS NOT NULL
    GROUP BY ALL
)
