WITH centred AS (
    SELECT row_id, ln(price) - avg(ln(price)) OVER (PARTITION BY origin, destination) AS v FROM bookable
), compared AS (
    SELECT factor, category, v, avg(v) OVER (PARTITION BY factor) AS overall,
           avg(v) OVER (PARTITION BY factor, category) AS own
    FROM centred JOIN categories USING (row_id)
)
SELECT factor, count(v) AS offers, count(DISTINCT category) AS categories,
       CASE WHEN stddev_pop(v) > 1e-12
            THEN sum(pow(own - overall, 2)) / sum(pow(v - overall, 2)) END AS explained_share
FROM (
    SELECT unnest(['airlines', 'fare_class', 'checked_baggage', 'layover_airport', 'is_direct', 'weekday',
                   'flight_month', 'lead_week']) AS factor
) LEFT JOIN compared USING (factor)
GROUP BY factor
