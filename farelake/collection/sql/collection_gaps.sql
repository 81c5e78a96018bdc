SELECT origin, destination, search_date + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - search_date - 1)::INTEGER AS gap_days
FROM (SELECT *, lead(search_date) OVER (PARTITION BY origin, destination ORDER BY search_date) AS next_day FROM routed)
WHERE next_day - search_date > 1
