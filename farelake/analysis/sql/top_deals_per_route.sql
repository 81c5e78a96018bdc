WITH rated AS (
    SELECT *, median(price) OVER (PARTITION BY origin, destination, date_trunc('month', flight_date)) AS usual_price,
           price / usual_price AS price_ratio
    FROM bookable
)
SELECT origin, destination,
       row_number() OVER (PARTITION BY origin, destination ORDER BY price_ratio, row_id)::INTEGER AS deal_rank,
       row_id, flight_date, price, usual_price, price_ratio
FROM rated
QUALIFY deal_rank <= 10
