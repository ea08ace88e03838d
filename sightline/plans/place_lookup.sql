-- The US town and code of every location, from its parts between commas.
WITH locations AS (
    SELECT string_split(value, chr(9))[3] AS location, count(*) AS report_count
    FROM report_lines WHERE len(string_split(value, chr(9))) = 6
    GROUP BY 1
),
placed AS (
    SELECT *, list_filter(
        list_transform(
            string_split(regexp_replace(location, '\([^)]*\)', '', 'g'), ','),
            lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ), lambda p: p <> '') AS parts
    FROM locations WHERE location <> ''
)
SELECT location,
       CASE WHEN code IS NOT NULL THEN regexp_replace(lower(parts[1]), '[\x00-\x20]+', ' ', 'g') END AS town,
       code, report_count
FROM placed LEFT JOIN us_states
  ON len(parts) >= 2 AND regexp_full_match(parts[-1], '[A-Za-z]+') AND upper(parts[-1]) = upper(code)
