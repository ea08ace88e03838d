-- A text is known in a file if a file that arrived earlier holds it as well.
WITH arrived AS (
    SELECT source_file, min(received_at) AS first_received FROM report_lines GROUP BY source_file
),
held AS (
    SELECT DISTINCT source_file, first_received, regexp_replace(value, '\r$', '') AS text
    FROM report_lines JOIN arrived USING (source_file)
    WHERE value IS NOT NULL AND len(string_split(value, chr(9))) = 6
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY first_received, source_file) AS place FROM held
)
SELECT source_file, first_received, count(*) AS texts, count(*) FILTER (place > 1) AS known_texts,
       count(*) FILTER (place > 1) / count(*) AS known_share
FROM ranked GROUP BY source_file, first_received
