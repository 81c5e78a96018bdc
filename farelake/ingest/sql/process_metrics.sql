WITH events AS (
    SELECT folder, CASE WHEN problem IS NULL THEN 'file' ELSE 'error' END AS kind FROM snapshot_files
    UNION ALL
    SELECT folder, CASE WHEN is_offer THEN 'row' ELSE 'error' END FROM list_elements
)
SELECT folder IS NULL AS is_total, coalesce(folder, 'TOTAL') AS folder,
       count(*) FILTER (kind = 'file') AS processed_files, count(*) FILTER (kind = 'error') AS error_count,
       count(*) FILTER (kind = 'row') AS total_rows
FROM events
GROUP BY ROLLUP (events.folder)
