WITH both_sides AS (
    SELECT folder, search_date, flight_date, origin, destination, departure_time, arrival_time, price::DOUBLE AS price,
           false AS is_new, row_id AS source_id, NULL AS landed_at, NULL AS offer_no
    FROM combined_flights
    UNION ALL
    SELECT folder, search_date, flight_date, origin, destination, departure_time, arrival_time, price,
           true, snapshot_id, landed_at, offer_no
    FROM offers
), keyed AS (
    SELECT * EXCLUDE (origin, destination, departure_time, arrival_time),
           nullif(nullif(COLUMNS(['origin', 'destination', 'departure_time', 'arrival_time']), ''), 'N/A')
    FROM both_sides
)
SELECT folder, search_date, flight_date, origin, destination, departure_time, arrival_time, price, is_new, source_id
FROM keyed
QUALIFY count(DISTINCT is_new) OVER (PARTITION BY folder) = 1 OR row_number() OVER (
    PARTITION BY folder, search_date, flight_date, origin, destination, departure_time, arrival_time
    ORDER BY is_new DESC, landed_at DESC, source_id DESC, offer_no DESC
) = 1
