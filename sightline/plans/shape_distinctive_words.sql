-- A word's share of each shape's reports, divided by its share of all reports.
WITH split AS (
    SELECT string_split(value, chr(9)) AS f FROM report_lines WHERE value IS NOT NULL
),
reports AS (
    SELECT row_number() OVER () AS id,
           CASE WHEN f[4] = '' THEN 'none'
                ELSE regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS shape,
           list_distinct(list_transform(regexp_extract_all(f[6], '\p{L}+'), lambda w: lower(w))) AS words
    FROM split WHERE len(f) = 6
),
said AS (
    SELECT id, shape, unnest(words) AS word FROM reports
),
shapes AS (
    SELECT shape, count(*) AS n FROM reports GROUP BY shape
),
words AS (
    SELECT word, count(*) AS n FROM said GROUP BY word
)
SELECT s.shape, s.word, count(*) AS reports,
       (count(*) / any_value(shapes.n)) / (any_value(words.n) / (SELECT count(*) FROM reports)) AS lift
FROM said s JOIN shapes USING (shape) JOIN words USING (word)
GROUP BY s.shape, s.word
