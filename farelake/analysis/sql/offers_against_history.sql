SELECT snapshot_id, s.price AS lowest_price, h.searched_at AS previous_searched_at, h.price AS previous_price,
       s.price - h.price AS price_change
FROM cheapest_per_search s ASOF LEFT JOIN (
    SELECT origin, destination, flight_date, search_date_with_hour AS searched_at, min(price) AS price
    FROM priced
    WHERE price > 0 AND search_date_with_hour IS NOT NULL
    GROUP BY ALL
) h USING (origin, destination, flight_date, searched_at)
