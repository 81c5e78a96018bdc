WITH latest AS (
    SELECT DISTINCT ON (origin, destination, flight_date) origin, destination, flight_date, search_date, row_id, price
    FROM bookable
    ORDER BY search_date DESC, price, row_id
)
SELECT *, min(price) OVER nearby AS best_nearby_price,
       arg_min(flight_date, (price, flight_date)) OVER nearby AS best_nearby_date
FROM latest
WINDOW nearby AS (
    PARTITION BY origin, destination ORDER BY flight_date
    RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING
)
