SELECT *, failures = 0 AS passed
FROM (VALUES
    ('unique', 'flight_id',
     (SELECT count(*) FROM (SELECT 1 FROM combined_flights GROUP BY flight_id HAVING count(flight_id) > 1))),
    ('not_null', 'flight_id', (SELECT count(*) FROM combined_flights WHERE flight_id IS NULL)),
    ('not_null', 'origin', (SELECT count(*) FROM combined_flights WHERE origin IS NULL)),
    ('not_null', 'destination', (SELECT count(*) FROM combined_flights WHERE destination IS NULL)),
    ('not_null', 'flight_date', (SELECT count(*) FROM combined_flights WHERE flight_date IS NULL)),
    ('not_null', 'price', (SELECT count(*) FROM combined_flights WHERE price IS NULL)),
    ('positive_values', 'price', (SELECT count(*) FROM combined_flights WHERE price <= 0)),
    ('positive_values', 'duration', (SELECT count(*) FROM combined_flights WHERE duration <= 0))
) AS results (test_name, column_name, failures)
