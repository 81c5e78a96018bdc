WITH predicted AS (
    SELECT test_month, y,
           avg(y) OVER (ORDER BY test_month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS overall,
           coalesce(avg(y) OVER (PARTITION BY origin, destination
                                 ORDER BY test_month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), overall) AS route,
           coalesce(avg(y) OVER (PARTITION BY origin, destination, airlines
                                 ORDER BY test_month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), route) AS carrier,
           coalesce(avg(y) OVER (PARTITION BY origin, destination, airlines, fare_class
                                 ORDER BY test_month RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), carrier) AS fare
    FROM (SELECT *, date_trunc('month', search_date)::DATE AS test_month, ln(price) AS y FROM bookable)
), errors AS (
    SELECT test_month, unnest(['overall', 'route', 'route_carrier', 'route_carrier_fare']) AS model,
           abs(unnest([overall, route, carrier, fare]) - y) AS error
    FROM predicted
    WHERE overall IS NOT NULL
)
SELECT test_month, model, count(*) AS test_rows, avg(error) AS mean_error,
       row_number() OVER (PARTITION BY test_month ORDER BY round(avg(error), 12), model) = 1 AS is_best
FROM errors
GROUP BY test_month, model
