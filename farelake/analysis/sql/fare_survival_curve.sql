WITH cases AS (
    SELECT origin, destination, bool_or(later.price > seen.price) AS rose,
           (coalesce(min(later.search_date) FILTER (later.price > seen.price), max(later.search_date))
            - seen.search_date)::INTEGER AS days_waited
    FROM day_prices AS seen
    JOIN day_prices AS later USING (origin, destination, flight_date, departure_time, arrival_time)
    WHERE later.search_date > seen.search_date
    GROUP BY origin, destination, flight_date, departure_time, arrival_time, seen.search_date
), lengths AS (
    SELECT origin, destination, days_waited,
           (sum(count(*)) OVER (PARTITION BY origin, destination ORDER BY days_waited DESC))::BIGINT AS at_risk,
           count(*) FILTER (rose) AS risen, count(*) FILTER (NOT rose) AS censored
    FROM cases
    GROUP BY origin, destination, days_waited
)
SELECT *, product(1 - risen / at_risk) OVER (PARTITION BY origin, destination ORDER BY days_waited) AS survival
FROM lengths
