SELECT row_id, origin, destination, flight_date, search_date, price, duration
FROM bookable
WHERE duration > 0
QUALIFY price < coalesce(min(price) OVER (
    PARTITION BY origin, destination, flight_date, search_date ORDER BY duration, price, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 'infinity')
