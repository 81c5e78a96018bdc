SELECT destination_city, count(DISTINCT snapshot_id) AS snapshots, coalesce(c.country, 'France') AS country,
       c.country IS NULL AS country_is_default, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_located
FROM fare_snapshots
LEFT JOIN city_countries c ON city = destination_city
LEFT JOIN geocodes ON place = destination_city || ', ' || coalesce(c.country, 'France')
WHERE destination_city NOT IN ('', 'N/A') AND (country_is_default OR NOT is_located)
GROUP BY ALL
