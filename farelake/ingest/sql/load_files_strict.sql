SELECT * FROM (
    SELECT file_id, offer_no, folder, document ->> 'search_date' AS search_date,
           document ->> 'flight_date' AS flight_date, document ->> 'origin' AS origin,
           document ->> 'destination' AS destination, element ->> 'departure_time' AS departure_time,
           element ->> 'arrival_time' AS arrival_time, element ->> 'duration' AS duration,
           element ->> 'fare_class' AS fare_class
    FROM list_elements
    QUALIFY bool_and(is_offer) OVER (PARTITION BY file_id)
)
WHERE search_date IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
