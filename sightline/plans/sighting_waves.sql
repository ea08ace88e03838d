-- Runs of consecutive days per location as written: the day minus its rank
-- among the location's days stays the same within a run.
WITH split AS (
    SELECT string_split(value, chr(9)) AS f FROM report_lines WHERE value IS NOT NULL
),
dated AS (
    SELECT f[3] AS location,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
                 AND coalesce(TRY_CAST(f[1] AS BIGINT), 0) BETWEEN 10000101 AND 99991231
                THEN TRY_CAST(substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 1, 4) || '-'
                           || substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 5, 2) || '-'
                           || substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 7, 2) AS DATE) END AS day
    FROM split WHERE len(f) = 6
),
daily AS (
    SELECT location, day, count(*) AS reports FROM dated
    WHERE day IS NOT NULL AND location <> '' GROUP BY location, day
),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS run FROM daily
)
SELECT location, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(sum(reports) AS BIGINT) AS report_count
FROM runs GROUP BY location, run HAVING count(*) >= 2
