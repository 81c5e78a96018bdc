WITH objects AS (
    SELECT 'document' AS scope, file_id, landed_at, document::JSON AS object
    FROM snapshot_files WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT 'offer', file_id, landed_at, element FROM list_elements WHERE is_offer
), members AS (
    SELECT *, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind FROM objects
)
SELECT scope, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT file_id) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM members
GROUP BY ALL
