WITH variables AS (
    SELECT row_id, destination, unnest(range(6)) AS position,
           unnest(['price', 'duration', 'days_until_flight', 'route_competition', 'route_frequency',
                   'distance_km']) AS name,
           unnest([price, duration, lead_days, route_competition, route_frequency, distance_km]) AS v
    FROM routed JOIN routes USING (origin, destination)
)
SELECT x.destination, x.name AS var_x, y.name AS var_y, count(x.v + y.v) AS n,
       CASE WHEN min(x.v + 0 * y.v) < max(x.v + 0 * y.v) AND min(y.v + 0 * x.v) < max(y.v + 0 * x.v)
            THEN corr(x.v, y.v) END AS correlation
FROM variables x JOIN variables y ON x.row_id = y.row_id AND y.position <= x.position
GROUP BY ALL
