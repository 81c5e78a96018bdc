WITH bids AS (
    SELECT *, count(DISTINCT airlines) OVER market > 1 AS has_rival, price = min(price) OVER market AS is_lowest
    FROM bookable
    WHERE airlines IS NOT NULL
    WINDOW market AS (PARTITION BY origin, destination, flight_date, search_date)
), shares AS (
    SELECT origin, destination, airlines, count(*) AS offers,
           count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS offer_share,
           count(DISTINCT (flight_date, search_date)) FILTER (has_rival) AS contested,
           count(DISTINCT (flight_date, search_date)) FILTER (has_rival AND is_lowest) AS cheapest
    FROM bids
    GROUP BY origin, destination, airlines
)
SELECT origin, destination, airlines, offers, offer_share,
       sum(offer_share * offer_share) OVER (PARTITION BY origin, destination) AS concentration, contested, cheapest
FROM shares
