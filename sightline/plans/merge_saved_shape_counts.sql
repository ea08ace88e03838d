-- Saved count lines: split at every tab into exactly two fields; a count is
-- an optional sign and ASCII digits within 64 bits.
WITH saved AS (
    SELECT output_dir, part_file, line_no, value, string_split(value, chr(9)) AS f
    FROM saved_outputs
),
checked AS (
    SELECT *,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
                THEN TRY_CAST(f[2] AS BIGINT) END AS second_count,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[1] AS BIGINT) END AS first_count,
           len(f) = 2 AND length(f[1]) - length(replace(f[1], ' ', '')) = 1
               AND split_part(f[1], ' ', 1) <> '' AND split_part(f[1], ' ', 2) <> '' AS state_year_key
    FROM saved
),
shape_lines AS (
    SELECT output_dir, part_file, line_no, f[1] AS shape, second_count AS report_count
    FROM checked
    WHERE suffix(output_dir, '/shapecount/intermediate/output') AND second_count IS NOT NULL
),
state_year_lines AS (
    SELECT output_dir, split_part(f[1], ' ', 1) AS state, split_part(f[1], ' ', 2) AS year,
           second_count AS report_count
    FROM checked
    WHERE suffix(output_dir, '/yearstatecount/output') AND state_year_key
      AND second_count IS NOT NULL
)
SELECT shape, CAST(sum(report_count) AS BIGINT) AS report_count,
       count(DISTINCT output_dir) AS runs
FROM shape_lines GROUP BY shape
