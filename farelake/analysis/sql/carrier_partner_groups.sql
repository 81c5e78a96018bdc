WITH RECURSIVE links AS (
    SELECT airlines AS carrier, flight_connection_company AS partner FROM flights
    UNION
    SELECT flight_connection_company, airlines FROM flights
), reachable AS (
    SELECT carrier, carrier AS other FROM links WHERE carrier IS NOT NULL
    UNION
    SELECT r.carrier, partner FROM reachable r JOIN links l ON l.carrier = r.other WHERE partner IS NOT NULL
)
SELECT carrier, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.carrier = r.carrier AND partner <> l.carrier) AS partners,
       coalesce(sum(sold), 0)::BIGINT AS group_offers
FROM reachable r LEFT JOIN (SELECT airlines AS other, count(*) AS sold FROM flights GROUP BY ALL) USING (other)
GROUP BY carrier
