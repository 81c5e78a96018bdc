WITH boxed AS (
    SELECT *, quantile_cont(price, 0.25) OVER box AS q1, quantile_cont(price, 0.75) OVER box AS q3,
           price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM categories
    WHERE factor IN ('airlines', 'checked_baggage', 'is_direct', 'flight_month')
    WINDOW box AS (PARTITION BY destination, factor, category)
)
SELECT destination, factor, category, count(*) AS n, q1, median(price) AS median_price, q3,
       min(price) FILTER (inside) AS whisker_low, max(price) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
