SELECT folder, left(folder, 3) AS code, city AS destination_city,
       count(*) FILTER (is_json) AS deliveries, count(DISTINCT file_name) FILTER (is_json) AS json_files,
       count(*) FILTER (NOT is_json) AS other_files, max(landed_at) FILTER (is_json) AS last_landed_at
FROM (SELECT *, suffix(file_name, '.json') AS is_json FROM landing_files)
LEFT JOIN destinations ON destinations.code = left(folder, 3)
WHERE regexp_matches(folder, '^\pL{3}')
GROUP BY ALL
