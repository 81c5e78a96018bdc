SELECT coalesce(c.country, 'France') AS country, c.country IS NULL AS country_is_default,
       CASE WHEN duration <= 90 THEN 'très_court' WHEN duration <= 180 THEN 'court'
            WHEN duration <= 360 THEN 'moyen' WHEN duration <= 720 THEN 'long' ELSE 'très_long' END AS flight_type,
       count(*) AS offers, sum(price) / sum(distance_km) AS price_per_km,
       sum(price) / sum(duration) AS price_per_minute
FROM flights LEFT JOIN city_countries c ON city = destination_city
WHERE destination_city IS NOT NULL AND price > 0 AND duration > 0 AND distance_km > 0
GROUP BY ALL
