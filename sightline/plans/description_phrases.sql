-- Neighbouring words of distinct descriptions whose log-likelihood ratio speaks against chance.
WITH texts AS (
    SELECT DISTINCT regexp_replace(string_split(value, chr(9))[6], '\r$', '') AS text
    FROM report_lines WHERE value IS NOT NULL AND len(string_split(value, chr(9))) = 6
),
words AS (
    SELECT list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)) AS w FROM texts
),
pairs AS (
    SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM words WHERE len(w) > 1
),
counted AS (
    SELECT word, next_word, count(*) AS k FROM pairs GROUP BY word, next_word
),
totals AS (
    SELECT word, next_word, k, CAST(sum(k) OVER (PARTITION BY word) AS DOUBLE) AS r,
           CAST(sum(k) OVER (PARTITION BY next_word) AS DOUBLE) AS c, CAST(sum(k) OVER () AS DOUBLE) AS n
    FROM counted
),
scored AS (
    SELECT word, next_word, k, r * c / n AS expected,
           2 * (k * ln(k / (r * c / n))
                + CASE WHEN r > k THEN (r - k) * ln((r - k) / (r * (n - c) / n)) ELSE 0 END
                + CASE WHEN c > k THEN (c - k) * ln((c - k) / ((n - r) * c / n)) ELSE 0 END
                + CASE WHEN n - r - c + k > 0
                       THEN (n - r - c + k) * ln((n - r - c + k) / ((n - r) * (n - c) / n)) ELSE 0 END) AS score
    FROM totals
)
SELECT word, next_word, k AS occurrences, expected, score FROM scored WHERE k > expected AND score >= 10.83
