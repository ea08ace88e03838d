-- Written shapes, each replaced by its reviewed canonical shape if it has one.
WITH written AS (
    SELECT CASE WHEN f[4] = '' THEN 'none' ELSE regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS shape
    FROM (SELECT string_split(value, chr(9)) AS f FROM report_lines WHERE value IS NOT NULL) WHERE len(f) = 6
)
SELECT count(*) AS report_count, coalesce(canonical, shape) AS shape
FROM written LEFT JOIN shape_vocabulary ON spelling = shape
GROUP BY 2 ORDER BY 1 DESC, 2 LIMIT 10
