WITH cells AS (
    SELECT *, text IS NULL OR (column_name IN ('price', 'distance_km') AND text LIKE '%nan') AS is_null
    FROM (SELECT folder, COLUMNS(* EXCLUDE (row_id, folder))::VARCHAR FROM combined_flights)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (folder))))
)
SELECT folder, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null) AS filled_rows, count(*) FILTER (text IN ('', 'N/A')) AS marker_rows
FROM cells
GROUP BY ALL
