WITH placed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(replace(side, '+1', ''), '[\s\pZ]*([01]?\d|2[0-3]):[0-5]?\d[\s\pZ]*')
             THEN flight_date + to_days(contains(side, '+1')::INTEGER)
                  + to_hours(try_cast(regexp_extract(replace(side, '+1', ''), '(\d+):', 1) AS INTEGER))
                  + to_minutes(try_cast(regexp_extract(replace(side, '+1', ''), ':(\d+)', 1) AS INTEGER)) END
        FOR side IN [departure_time, arrival_time]
    ] AS moments
    FROM offers
)
SELECT snapshot_id, offer_no, departure_time, arrival_time,
       moments[1] AS flight_date_with_time, moments[2] AS flight_arrival_with_time,
       CASE WHEN hour(moments[1]) BETWEEN 5 AND 11 THEN 'morning'
            WHEN hour(moments[1]) BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour(moments[1]) BETWEEN 17 AND 21 THEN 'evening'
            WHEN moments[1] IS NOT NULL THEN 'night' END AS departure_period
FROM placed
