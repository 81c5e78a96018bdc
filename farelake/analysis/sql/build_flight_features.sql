SELECT row_id, origin, destination, price / nullif(route_mean, 0) AS price_vs_route_avg,
       price / nullif(duration, 0) AS price_per_minute, price_volatility,
       month(search_date)::INTEGER AS search_month, month(flight_date)::INTEGER AS flight_month,
       is_weekend, season, route_competition, route_frequency
FROM routed JOIN routes USING (origin, destination)
