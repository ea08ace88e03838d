-- Landed files whose UTC arrival day is at least one day after the date in
-- their path (.../YYYY/MM/DD/<file>); files without such a date are left out.
WITH per_file AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS lines
    FROM report_lines GROUP BY source_file
),
dated AS (
    SELECT source_file,
           CAST(try_strptime(regexp_extract(source_file, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1),
                             '%Y/%m/%d') AS DATE) AS path_date,
           received_at, lines
    FROM per_file
)
SELECT source_file, path_date, received_at,
       CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - path_date AS BIGINT) AS days_late,
       lines
FROM dated
WHERE path_date IS NOT NULL
  AND CAST(received_at AT TIME ZONE 'UTC' AS DATE) - path_date >= 1
