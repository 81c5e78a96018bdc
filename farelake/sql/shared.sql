-- Table expressions that the statements in each package's sql folder build on.
WITH
-- The stored flights, with missing text and non-finite prices as null.
flights AS (
    SELECT * REPLACE (
        nullif(nullif(origin, ''), 'N/A') AS origin,
        nullif(nullif(destination, ''), 'N/A') AS destination,
        nullif(nullif(destination_city, ''), 'N/A') AS destination_city,
        nullif(nullif(departure_time, ''), 'N/A') AS departure_time,
        nullif(nullif(arrival_time, ''), 'N/A') AS arrival_time,
        nullif(nullif(checked_baggage, ''), 'N/A') AS checked_baggage,
        nullif(nullif(layover_airport, ''), 'N/A') AS layover_airport,
        nullif(nullif(airlines, ''), 'N/A') AS airlines,
        nullif(nullif(flight_connection_company, ''), 'N/A') AS flight_connection_company,
        nullif(nullif(fare_class, ''), 'N/A') AS fare_class,
        CASE WHEN isfinite(price) THEN price::DOUBLE END AS price,
        CASE WHEN isfinite(distance_km) THEN distance_km END AS distance_km
    ),
    (flight_date - search_date)::INTEGER AS lead_days,
    try_cast(regexp_extract(departure_time, '^(\d\d?):', 1) AS INTEGER) AS departure_hour,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(flight_date) % 12 // 3 + 1] AS season,
    coalesce(isodow(flight_date) >= 6, false) AS is_weekend
    FROM combined_flights
),
routed AS (SELECT * FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL),
priced AS (SELECT * FROM routed WHERE price IS NOT NULL),
bookable AS (SELECT * FROM priced WHERE price > 0 AND lead_days IS NOT NULL),
day_prices AS (
    SELECT origin, destination, flight_date, departure_time, arrival_time, search_date, min(price) AS price
    FROM bookable
    WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
    GROUP BY ALL
),
routes AS (
    SELECT origin, destination, count(*) AS route_frequency, count(DISTINCT airlines) AS route_competition,
           avg(price) AS route_mean, stddev_samp(price) / nullif(avg(price), 0) AS price_volatility
    FROM routed
    GROUP BY ALL
),
-- Each priced row once per factor under which it has a category.
categories AS (
    SELECT * FROM (
        SELECT row_id, destination, price, airlines, checked_baggage, fare_class, layover_airport,
               is_direct::VARCHAR AS is_direct, dayname(flight_date) AS weekday,
               month(flight_date)::VARCHAR AS flight_month, lead_days::VARCHAR AS lead_days,
               floor(lead_days / 7)::INTEGER::VARCHAR AS lead_week, departure_hour::VARCHAR AS "hour"
        FROM priced
    ) UNPIVOT (category FOR factor IN (COLUMNS(* EXCLUDE (row_id, destination, price))))
),
-- The snapshots with typed dates.
searches AS (
    SELECT * EXCLUDE (search_date, flight_date, moments),
           moments[1] AS searched_at, moments[1]::DATE AS search_date, moments[2]::DATE AS flight_date
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND t >= '0001' THEN try_cast(t AS TIMESTAMP) END
            FOR t IN [search_date, flight_date]
        ] AS moments
        FROM fare_snapshots
    )
),
-- One row per offer of a snapshot, with its price as a number and the two sides of its time range.
offers AS (
    SELECT * EXCLUDE (digits, sides),
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS price,
           CASE WHEN len(sides) = 2 THEN sides[1] ELSE 'N/A' END AS departure_time,
           CASE WHEN len(sides) = 2 THEN sides[2] ELSE 'N/A' END AS arrival_time
    FROM (
        SELECT *,
               regexp_replace(regexp_replace(offer.price, '[€ \x{A0}\x{202F}]', '', 'g'),
                              '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS digits,
               [regexp_replace(side, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
                FOR side IN regexp_split_to_array(offer.departure_time, '[-–—]')] AS sides
        FROM (
            SELECT * EXCLUDE (flights), generate_subscripts(flights, 1)::INTEGER AS offer_no,
                   unnest(flights) AS offer
            FROM searches
        )
        WHERE offer IS NOT NULL
    )
),
-- The offers with their duration and their layover in minutes.
timed_offers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t[1], '[+-]?\d+') AND regexp_full_match(coalesce(t[2], '0'), '[+-]?\d+')
             THEN try_cast(60 * try_cast(t[1] AS DOUBLE) + try_cast(coalesce(t[2], '0') AS DOUBLE) AS INTEGER) END
        FOR t IN texts
    ] AS minutes
    FROM (
        SELECT *, [regexp_extract_all(replace(replace(lower(t), 'h', ' '), 'min', ''), '[^\s\pZ]+')
                   FOR t IN [offer.duration, offer.layover_duration]] AS texts
        FROM offers
    )
),
cheapest_per_search AS (
    SELECT snapshot_id, origin, destination, flight_date, searched_at, min(price) AS price
    FROM offers
    WHERE price > 0 AND origin NOT IN ('', 'N/A') AND destination NOT IN ('', 'N/A')
      AND searched_at IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
),
-- The JSON files of the destination folders, with what is wrong with each.
snapshot_files AS (
    SELECT *, CASE
        WHEN body IS NULL OR regexp_full_match(body, '[\s\pZ]*') THEN 'empty'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_an_object'
        WHEN json_type(document, '$.flights') IS DISTINCT FROM 'ARRAY' THEN 'no_flights'
    END AS problem
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM landing_files)
    WHERE regexp_matches(folder, '^\pL{3}') AND suffix(file_name, '.json')
),
list_elements AS (
    SELECT *, json_type(element) IS NOT DISTINCT FROM 'OBJECT' AS is_offer
    FROM (
        SELECT * EXCLUDE (body, list), generate_subscripts(list, 1)::INTEGER AS offer_no, unnest(list) AS element
        FROM (SELECT *, json_extract(document, '$.flights[*]') AS list FROM snapshot_files WHERE problem IS NULL)
    )
)
