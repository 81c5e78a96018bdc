SELECT file_id, offer_no, folder, document ->> 'search_date' AS search_date,
       document ->> 'flight_date' AS flight_date, document ->> 'destination' AS destination,
       element ->> 'departure_time' AS departure_time, element ->> 'price' AS price,
       CASE element ->> 'is_direct' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_direct,
       try_cast(json_extract(element, '$.airlines') AS VARCHAR[]) AS airlines
FROM list_elements
WHERE is_offer
