WITH observations AS (
    SELECT origin, destination, lead_days // 7 AS lead_week, min(price) / min(min(price)) OVER trip AS markup
    FROM bookable
    WHERE lead_days >= 0
    GROUP BY origin, destination, flight_date, lead_days
    WINDOW trip AS (PARTITION BY origin, destination, flight_date)
    QUALIFY count(*) OVER trip >= 2
)
SELECT origin, destination, lead_week, count(*) AS observations, median(markup) AS median_markup,
       row_number() OVER (PARTITION BY origin, destination ORDER BY median(markup), lead_week) = 1 AS is_best
FROM observations
GROUP BY origin, destination, lead_week
