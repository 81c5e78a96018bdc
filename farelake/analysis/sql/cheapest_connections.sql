WITH RECURSIVE legs AS (
    SELECT DISTINCT ON (origin, destination, flight_date) origin, destination, flight_date, price
    FROM bookable
    ORDER BY search_date DESC, price
), journeys AS (
    SELECT flight_date AS start_date, destination, flight_date AS arrived, price AS cost, 1 AS length
    FROM legs WHERE origin = 'BOD'
    UNION ALL
    SELECT start_date, l.destination, l.flight_date, min(cost + l.price), length + 1
    FROM journeys j JOIN legs l ON l.origin = j.destination AND l.flight_date BETWEEN arrived + 1 AND start_date + 7
    GROUP BY ALL
)
SELECT start_date, destination, min(cost) AS total_price, first(length ORDER BY cost, length) AS legs,
       min(cost) FILTER (length = 1) AS single_price
FROM journeys
WHERE destination <> 'BOD'
GROUP BY ALL
