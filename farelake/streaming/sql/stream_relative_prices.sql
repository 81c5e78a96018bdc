SELECT snapshot_id, offer_no, price, route_mean, price / nullif(route_mean, 0) AS price_vs_route_avg
FROM offers LEFT JOIN routes USING (origin, destination)
