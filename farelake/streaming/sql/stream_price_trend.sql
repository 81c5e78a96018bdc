SELECT destination, search_date AS search_day, count(*) AS offers, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT snapshot_id, offer_no, destination, search_date, price FROM offers)
WHERE price > 0 AND search_date IS NOT NULL AND destination NOT IN ('', 'N/A')
GROUP BY ALL
