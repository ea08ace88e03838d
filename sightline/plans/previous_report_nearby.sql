-- The latest earlier day with a report of the same US town, and that day's first report.
WITH reports AS (
    SELECT DISTINCT source_file, line_offset, string_split(value, chr(9)) AS f FROM report_lines WHERE value IS NOT NULL
),
placed AS (
    SELECT source_file, line_offset,
           regexp_replace(string_split(f[3], ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
           lower(regexp_replace(string_split(f[3], ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS town,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
                 AND coalesce(TRY_CAST(f[1] AS BIGINT), 0) BETWEEN 10000101 AND 99991231
                THEN TRY_CAST(substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 1, 4) || '-'
                           || substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 5, 2) || '-'
                           || substr(CAST(CAST(f[1] AS BIGINT) AS VARCHAR), 7, 2) AS DATE) END AS day
    FROM reports WHERE len(f) = 6
),
kept AS (
    SELECT * FROM placed
    WHERE day IS NOT NULL AND town <> '' AND state IN (SELECT code FROM us_states WHERE kind = 'state')
),
days AS (
    SELECT state, town, day, min(struct_pack(f := source_file, o := line_offset)) AS first
    FROM kept GROUP BY state, town, day
)
SELECT k.source_file, k.line_offset, k.state, k.town, k.day,
       d.day AS previous_day, d.first.f AS previous_file, d.first.o AS previous_offset
FROM kept k ASOF LEFT JOIN days d ON k.state = d.state AND k.town = d.town AND k.day > d.day
