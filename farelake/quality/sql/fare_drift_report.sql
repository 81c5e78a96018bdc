WITH measured AS (
    SELECT origin, destination, false AS is_new, [price, duration, layover_duration, lead_days] AS numbers FROM routed
    UNION ALL
    SELECT DISTINCT ON (snapshot_id, offer_no) origin, destination, true,
           [price, minutes[1], minutes[2], flight_date - search_date]
    FROM timed_offers
), stacked AS (
    SELECT origin, destination, is_new, unnest(numbers) AS number,
           unnest(['price', 'duration', 'layover_duration', 'days_until_flight']) AS "variable"
    FROM measured
), gaps AS (
    SELECT *, count(number) FILTER (is_new) OVER up_to / nullif(count(number) FILTER (is_new) OVER route, 0)
            - count(number) FILTER (NOT is_new) OVER up_to / nullif(count(number) FILTER (NOT is_new) OVER route, 0) AS gap
    FROM stacked
    WINDOW route AS (PARTITION BY origin, destination, "variable"),
           up_to AS (PARTITION BY origin, destination, "variable" ORDER BY number)
)
SELECT origin, destination, "variable",
       count(number) FILTER (NOT is_new) AS stored_values, count(number) FILTER (is_new) AS new_values,
       count(*) FILTER (NOT is_new AND number IS NULL) AS stored_missing,
       count(*) FILTER (is_new AND number IS NULL) AS new_missing,
       avg(number) FILTER (is_new) - avg(number) FILTER (NOT is_new) AS mean_shift, max(abs(gap)) AS drift
FROM gaps
GROUP BY ALL
HAVING count(DISTINCT is_new) = 2
