SELECT snapshot_id, origin, destination, flight_date, price,
       lag(snapshot_id) OVER trip AS previous_snapshot_id, lag(price) OVER trip AS previous_price
FROM cheapest_per_search
WINDOW trip AS (PARTITION BY origin, destination, flight_date ORDER BY searched_at, snapshot_id)
QUALIFY 10 * price <= 9 * previous_price
