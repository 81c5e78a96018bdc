WITH links AS (
    SELECT origin, search_date, count(price_before) AS matched_flights,
           coalesce(geomean(price / price_before), 1) AS daily_ratio
    FROM day_prices NATURAL LEFT JOIN (
        SELECT * EXCLUDE (search_date, price), search_date + 1 AS search_date, price AS price_before FROM day_prices
    )
    GROUP BY ALL
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY origin ORDER BY search_date) AS price_index FROM links
