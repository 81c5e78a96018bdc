WITH sorted AS (
    SELECT folder, list_sort(list(coalesce(price, -1))) AS v FROM offers GROUP BY folder
), terciles AS (
    SELECT folder, v[1] AS lowest, v[-1] AS highest, p * (len(v) - 1) AS pos, pos - floor(pos) AS t,
           v[floor(pos)::BIGINT + 1] AS lo, coalesce(v[floor(pos)::BIGINT + 2], lo) AS hi,
           CASE WHEN t >= 0.5 THEN hi - (hi - lo) * (1 - t) ELSE lo + (hi - lo) * t END AS edge
    FROM (SELECT *, unnest(['0.33333333333333326', '0.6666666666666665']::DOUBLE[]) AS p FROM sorted)
), edges AS (
    SELECT folder, min(edge) AS low_edge, max(edge) AS high_edge
    FROM terciles
    GROUP BY folder, lowest, highest
    HAVING lowest < low_edge AND low_edge < high_edge AND high_edge < highest
)
SELECT snapshot_id, offer_no, folder, price,
       CASE WHEN coalesce(price, -1) <= low_edge THEN 'cheap' WHEN coalesce(price, -1) <= high_edge THEN 'standard'
            WHEN high_edge IS NOT NULL THEN 'high' END AS price_category
FROM offers LEFT JOIN edges USING (folder)
