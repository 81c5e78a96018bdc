SELECT row_id, folder, airlines, price, superseded
FROM combined_flights JOIN (
    SELECT max(row_id) AS row_id, count(*) - 1 AS superseded
    FROM flights
    GROUP BY folder, search_date, flight_date, origin, destination, departure_time, arrival_time
) USING (row_id)
