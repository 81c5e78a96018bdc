SELECT DISTINCT ON (search_date, flight_date, origin, destination, departure_time, arrival_time)
       * EXCLUDE (landed_at)
FROM (
    SELECT search_date, flight_date,
           coalesce(nullif(COLUMNS(['origin', 'destination', 'departure_time', 'arrival_time']), ''), 'N/A'),
           snapshot_id, offer_no, price, landed_at
    FROM offers
)
ORDER BY landed_at DESC, snapshot_id DESC, offer_no DESC
