WITH compared AS (
    SELECT *, (origin, destination, flight_date, departure_time, arrival_time) AS flight,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY flight ORDER BY search_date) AS changed
    FROM day_prices
), versions AS (
    SELECT flight, origin, destination, flight_date, departure_time, arrival_time, version_no, price,
           min(search_date) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY flight ORDER BY search_date) AS version_no FROM compared)
    GROUP BY ALL
)
SELECT origin, destination, flight_date, departure_time, arrival_time, valid_from,
       lead(valid_from) OVER by_day AS valid_to, price, days_seen, price - lag(price) OVER by_day AS price_change
FROM versions
WINDOW by_day AS (PARTITION BY flight ORDER BY valid_from)
