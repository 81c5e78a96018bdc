SELECT snapshot_id, offer_no, folder, coalesce(COLUMNS(* EXCLUDE (snapshot_id, offer_no, folder)), 'N/A')
FROM (
    SELECT snapshot_id, offer_no, folder, origin, destination, destination_city, url,
           offer.origin_airport, offer.destination_airport, offer.checked_baggage, offer.hand_baggage,
           offer.layover_airport, offer.fare_class,
           offer.airlines[1] AS airlines, offer.airlines[2] AS flight_connection_company
    FROM offers
)
