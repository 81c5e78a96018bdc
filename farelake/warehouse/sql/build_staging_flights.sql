SELECT flight_id, row_id, search_date, flight_date, origin, destination, airlines, fare_class, is_direct,
       duration, price
FROM flights
WHERE flight_id IS NOT NULL AND (price IS NULL OR price > 0)
QUALIFY row_id = max(row_id) OVER (PARTITION BY flight_id)
