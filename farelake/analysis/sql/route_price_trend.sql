SELECT DISTINCT ON (origin, destination, search_date)
       origin, destination, search_date, count(*) OVER today AS offers, avg(price) OVER today AS mean_price,
       avg(price) OVER this_week AS mean_7d, mean_7d / avg(price) OVER last_week AS week_ratio
FROM bookable
WINDOW by_day AS (PARTITION BY origin, destination ORDER BY search_date),
       today AS (by_day RANGE CURRENT ROW),
       this_week AS (by_day RANGE INTERVAL 6 DAY PRECEDING),
       last_week AS (by_day RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
