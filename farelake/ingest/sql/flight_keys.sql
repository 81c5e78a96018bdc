SELECT snapshot_id, offer_no,
       array_to_string([
           coalesce(nullif(part, ''), 'N/A')
           FOR part IN [search_date::VARCHAR, flight_date::VARCHAR, origin, destination, departure_time, arrival_time]
       ], '_') AS flight_key,
       left(sha256(flight_key), 32) AS flight_id
FROM offers
