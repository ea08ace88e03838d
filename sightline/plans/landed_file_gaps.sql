-- Bytes of each landed file between the lines that are there.
WITH lines AS (
    SELECT source_file, line_offset, max(line_offset + coalesce(strlen(value), 0) + 1) AS line_end
    FROM report_lines GROUP BY source_file, line_offset
),
starts AS (
    SELECT *, coalesce(max(line_end) OVER (
        PARTITION BY source_file ORDER BY line_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS covered
    FROM lines
)
SELECT source_file, count(*) AS lines, max(line_end) AS file_bytes,
       CAST(sum(greatest(line_offset - covered, 0)) AS BIGINT) AS missing_bytes,
       count(*) FILTER (WHERE line_offset > covered) AS gaps,
       min(covered) FILTER (WHERE line_offset > covered) AS first_gap
FROM starts GROUP BY source_file
