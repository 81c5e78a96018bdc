SELECT coalesce(destination, 'N/A') AS destination, coalesce(strftime(search_date, '%Y-%m'), 'N/A') AS search_month,
       count(*) AS offers, count(DISTINCT folder) AS folders, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date,
       min(price) AS min_price, max(price) AS max_price
FROM flights
GROUP BY ALL
