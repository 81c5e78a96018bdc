WITH checked AS (
    SELECT o.landed_at,
           unnest(['search_date', 'flight_date', 'price', 'departure_time', 'duration', 'layover_duration']) AS field,
           unnest([raw.search_date, raw.flight_date, offer.price, offer.departure_time, offer.duration,
                   offer.layover_duration]) AS text,
           unnest([
               o.search_date IS NOT NULL, o.flight_date IS NOT NULL, price IS NOT NULL,
               list_bool_and([
                   regexp_full_match(replace(side, '+1', ''), '[\s\pZ]*([01]?\d|2[0-3]):[0-5]?\d[\s\pZ]*')
                   FOR side IN [departure_time, arrival_time]
               ])
           ] || [
               regexp_full_match(t[1] || ' ' || coalesce(t[2], '0'), '[+-]?\d+ [+-]?\d+')
                   AND abs(60 * try_cast(t[1] AS DOUBLE) + try_cast(coalesce(t[2], '0') AS DOUBLE)) < pow(2, 31)
               FOR t IN [regexp_extract_all(replace(replace(lower(d), 'h', ' '), 'min', ''), '[^\s\pZ]+')
                         FOR d IN [offer.duration, offer.layover_duration]]
           ]) AS readable
    FROM offers o
    JOIN (SELECT DISTINCT snapshot_id, search_date, flight_date FROM fare_snapshots) raw USING (snapshot_id)
)
SELECT field, regexp_replace(text, '\d+', '9', 'g') AS shape, count(*) AS offers, min(text) AS example,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM checked
WHERE text NOT IN ('', 'N/A') AND readable IS NOT TRUE
GROUP BY ALL
