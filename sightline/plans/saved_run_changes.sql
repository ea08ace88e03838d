-- Each run's valid counts against those of the run before it of the same kind.
WITH lines AS (
    SELECT *, string_split(value, chr(9)) AS f,
           CASE WHEN output_dir LIKE '%/yearstatecount/output' THEN 'years' ELSE 'shapes' END AS kind
    FROM saved_outputs
    WHERE output_dir LIKE '%/shapecount/intermediate/output' OR output_dir LIKE '%/yearstatecount/output'
),
runs AS (
    SELECT output_dir, lag(output_dir) OVER (PARTITION BY kind ORDER BY min(written_at), output_dir) AS previous_dir
    FROM lines GROUP BY kind, output_dir
),
counts AS (
    SELECT output_dir, f[1] AS item, CAST(sum(CAST(f[2] AS BIGINT)) AS BIGINT) AS n
    FROM lines WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    GROUP BY output_dir, f[1]
),
own AS (SELECT r.*, item, n FROM runs r JOIN counts USING (output_dir) WHERE previous_dir IS NOT NULL),
old AS (SELECT r.*, item, n FROM runs r JOIN counts c ON c.output_dir = previous_dir)
SELECT coalesce(own.output_dir, old.output_dir) AS output_dir, coalesce(own.previous_dir, old.previous_dir) AS previous_dir,
       coalesce(own.item, old.item) AS item, own.n AS report_count, old.n AS previous_count,
       coalesce(own.n, 0) - coalesce(old.n, 0) AS change
FROM own FULL JOIN old ON own.output_dir = old.output_dir AND own.item = old.item
WHERE own.n IS DISTINCT FROM old.n
