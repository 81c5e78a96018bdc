SELECT origin, destination, city, CASE WHEN city IS NOT NULL THEN coalesce(country, 'France') END AS country,
       count(*) AS offers, count(DISTINCT airlines) AS carriers, count(DISTINCT search_date) AS search_days,
       avg(price) FILTER (price > 0) AS mean_price, min(price) FILTER (price > 0) AS min_price,
       stddev_samp(price) FILTER (price > 0) / mean_price AS price_volatility,
       avg(is_direct::INTEGER) AS direct_share, avg(duration) FILTER (duration > 0) AS mean_duration
FROM routed LEFT JOIN destinations ON code = destination LEFT JOIN city_countries USING (city)
GROUP BY ALL
