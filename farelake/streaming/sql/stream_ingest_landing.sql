WITH texts AS (
    SELECT *, document ->> 'flight_date' AS day,
           regexp_replace(regexp_replace(element ->> 'price', '[€ \x{A0}\x{202F}]', '', 'g'),
                          '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS digits
    FROM list_elements
    WHERE is_offer
)
SELECT file_id, offer_no, folder, landed_at, coalesce(document ->> 'destination', 'N/A') AS destination,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND day >= '0001'
            THEN try_cast(left(day, 10) AS DATE) END AS flight_date,
       CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS price
FROM texts
