SELECT code AS destination, flight_date, city AS destination_city, 'flights_' || flight_date || '.json' AS file_name,
       'https://fares.example/flights/BOD-' || code || '/' || flight_date || '?sort=bestflight_a' AS url
FROM (
    SELECT *, unnest(generate_series(DATE '2024-12-16', DATE '2025-05-01', INTERVAL 1 DAY))::DATE AS flight_date
    FROM destinations
)
WHERE NOT EXISTS (
    SELECT 1 FROM landing_files l WHERE l.folder = code AND l.file_name = 'flights_' || flight_date || '.json'
)
