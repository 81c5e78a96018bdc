SELECT coalesce(destination, '(all)') AS destination, coalesce(season, '(all)') AS season,
       coalesce(day_type, '(all)') AS day_type, count(*) AS offers, count(DISTINCT airlines) AS carriers,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type FROM bookable) b
GROUP BY CUBE (b.destination, b.season, b.day_type)
HAVING count(*) > 0
