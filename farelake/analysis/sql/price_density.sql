WITH grids AS (
    SELECT destination, factor, category, stddev_samp(price) * pow(count(*), -0.2) AS h,
           min(price) - 2 * h AS low, max(price) + 2 * h AS high
    FROM categories
    WHERE factor IN ('fare_class', 'hour')
    GROUP BY ALL
    HAVING min(price) < max(price)
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS grid_price
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM grids)
)
SELECT destination, factor, category, point_no, grid_price,
       avg(exp(-pow((grid_price - price) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN categories USING (destination, factor, category)
GROUP BY ALL
