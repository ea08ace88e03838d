-- Each run's saved top ten against the counts that the run saved.
WITH lines AS (
    SELECT output_dir, string_split(value, chr(9)) AS f, output_dir LIKE '%/shapecount/final/output' AS is_top
    FROM saved_outputs
    WHERE output_dir LIKE '%/shapecount/intermediate/output' OR output_dir LIKE '%/shapecount/final/output'
),
fields AS (
    SELECT regexp_replace(output_dir, '/shapecount/(intermediate|final)/output$', '') AS run, is_top,
           CASE WHEN is_top THEN f[2] ELSE f[1] END AS shape, CASE WHEN is_top THEN f[1] ELSE f[2] END AS n
    FROM lines WHERE len(f) = 2
),
counts AS (
    SELECT run, shape, CAST(sum(TRY_CAST(n AS BIGINT)) FILTER (WHERE NOT is_top) AS BIGINT) AS saved_count,
           CAST(sum(TRY_CAST(n AS BIGINT)) FILTER (WHERE is_top) AS BIGINT) AS top_count
    FROM fields WHERE regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL
    GROUP BY run, shape
),
compared AS (
    SELECT *,
           (SELECT count(*) FROM counts o WHERE o.run = c.run AND o.saved_count > c.saved_count) AS higher,
           (SELECT count(*) FROM counts o
            WHERE o.run = c.run AND o.saved_count >= c.saved_count AND o.shape <> c.shape) AS no_lower
    FROM counts c
),
judged AS (
    SELECT run, shape, saved_count, top_count,
           CASE WHEN top_count IS NOT NULL AND saved_count IS DISTINCT FROM top_count THEN 'count'
                WHEN top_count IS NOT NULL AND higher >= 10 THEN 'surplus'
                WHEN top_count IS NULL AND no_lower < 10 THEN 'missing' END AS fault
    FROM compared
)
SELECT * FROM judged WHERE fault IS NOT NULL
