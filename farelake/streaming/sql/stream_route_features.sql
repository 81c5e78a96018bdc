SELECT origin, destination, route_frequency, route_competition, route_mean AS mean_price, price_volatility
FROM routes
