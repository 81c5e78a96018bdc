WITH classified AS (
    SELECT *, regexp_replace(html, '<!--.*?-->|<script.*?</script>', '', 'gs') AS visible,
           coalesce(len(regexp_extract_all(visible, '<div\s(?:[^>]*\s)?class="(?:[^"]*\s)?nrc6[\s"]')), 0) AS cards,
           CASE WHEN coalesce(html, '') = '' THEN 'no_content'
                WHEN html ILIKE '%captcha%' OR html ILIKE '%verify you''re a human%' THEN 'blocked'
                WHEN cards = 0 THEN 'no_results' ELSE 'ok' END AS outcome
    FROM result_pages
)
SELECT page_id, cards::INTEGER AS cards, outcome,
       row_number() OVER (search ORDER BY fetched_at DESC, page_id DESC) = 1
           AND NOT bool_or(outcome = 'ok') OVER search
           AND outcome IN ('blocked', 'no_content') AND attempt < 3 AS retry
FROM classified
WINDOW search AS (PARTITION BY destination, flight_date)
