SELECT origin, destination, count(*) AS markets, avg(direct - connecting) AS mean_premium,
       avg(direct / connecting) AS mean_ratio, count(*) FILTER (direct < connecting) AS direct_cheaper
FROM (
    SELECT origin, destination, min(price) FILTER (is_direct) AS direct,
           min(price) FILTER (NOT is_direct) AS connecting
    FROM bookable
    GROUP BY origin, destination, flight_date, search_date
)
WHERE direct IS NOT NULL AND connecting IS NOT NULL
GROUP BY ALL
