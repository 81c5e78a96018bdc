SELECT DISTINCT snapshot_id, searched_at AS search_date_with_hour, search_date, flight_date,
       (flight_date - search_date)::INTEGER AS days_until_flight, dayname(flight_date) AS day_of_week
FROM searches
