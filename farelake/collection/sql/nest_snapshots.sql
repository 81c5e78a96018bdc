SELECT r.origin, r.destination, r.flight_date, r.search_date_with_hour AS search_date, count(*) AS offers,
       list(raw.departure_time ORDER BY row_id) AS departure_times,
       list(raw.airlines ORDER BY row_id) AS airlines, list(r.price ORDER BY row_id) AS prices
FROM routed r JOIN combined_flights raw USING (row_id)
WHERE r.flight_date IS NOT NULL AND r.search_date_with_hour IS NOT NULL
GROUP BY ALL
