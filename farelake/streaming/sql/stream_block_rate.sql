SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (coalesce(html, '') = '') AS no_content,
       count(*) FILTER (html ILIKE '%captcha%' OR html ILIKE '%verify you''re a human%') AS blocked,
       blocked / fetches AS blocked_share
FROM result_pages
GROUP BY ALL
