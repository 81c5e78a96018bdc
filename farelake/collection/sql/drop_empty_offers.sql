SELECT snapshot_id, list_sort(list(DISTINCT offer_no)) AS kept_offers,
       (any_value(size) - count(DISTINCT offer_no))::INTEGER AS dropped
FROM offers JOIN (SELECT DISTINCT snapshot_id, len(flights) AS size FROM fare_snapshots) USING (snapshot_id)
WHERE list_bool_or([
    t <> 'N/A' AND regexp_matches(t, '[^\s\pZ]')
    FOR t IN list_concat(offer.airlines, [
        offer.departure_time, offer.arrival_time, offer.duration, offer.price, offer.destination_airport,
        offer.checked_baggage, offer.hand_baggage, offer.layover_airport, offer.layover_duration,
        offer.fare_class, offer.flight_number, offer.equipment_type
    ])
])
GROUP BY snapshot_id
