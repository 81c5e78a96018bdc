SELECT row_id, flight_id, rows_with_id, [tag FOR tag IN [
           CASE WHEN rows_with_id > 1 THEN 'unique_flight_id' END,
           CASE WHEN flight_id IS NULL THEN 'not_null_flight_id' END,
           CASE WHEN origin IS NULL THEN 'not_null_origin' END,
           CASE WHEN destination IS NULL THEN 'not_null_destination' END,
           CASE WHEN flight_date IS NULL THEN 'not_null_flight_date' END,
           CASE WHEN price IS NULL THEN 'not_null_price' END,
           CASE WHEN price <= 0 THEN 'positive_price' END,
           CASE WHEN duration <= 0 THEN 'positive_duration' END
       ] IF tag IS NOT NULL] AS failed_tests
FROM (SELECT *, nullif(count(flight_id) OVER (PARTITION BY flight_id), 0) AS rows_with_id FROM combined_flights)
WHERE len(failed_tests) > 0
