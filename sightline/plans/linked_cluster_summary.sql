-- Clusters share a sighting key (sighted_at, location, shape), or the whole
-- line where one of the three is missing; copies of a position count once.
WITH lines AS (
    SELECT DISTINCT source_file, line_offset, received_at, value, string_split(value, chr(9)) AS f
    FROM report_lines WHERE value IS NOT NULL AND len(string_split(value, chr(9))) = 6
),
keyed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[1] AS BIGINT), 0) ELSE 0 END AS sighted,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped
    FROM lines
),
linked AS (
    SELECT *, {'f': source_file, 'o': line_offset} AS position,
           CASE WHEN sighted <> 0 AND f[3] <> '' AND stripped <> ''
                THEN {'s': sighted, 'l': f[3], 'v': stripped} ELSE {'s': NULL, 'l': NULL, 'v': value} END AS key
    FROM keyed
)
SELECT min(position).f AS cluster_file, min(position).o AS cluster_offset, count(*) AS cluster_size,
       count(DISTINCT source_file) AS files, min(received_at) AS first_received, max(received_at) AS last_received,
       list_sort(list(DISTINCT CASE WHEN f[4] = '' THEN 'none' ELSE stripped END)) AS shapes
FROM linked GROUP BY key HAVING count(*) >= 2
