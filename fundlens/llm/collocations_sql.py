"""Equivalent SQL (DuckDB) for the collocations of ``documents``."""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang,
           list_filter(regexp_split_to_array(text, '[ \t]+'), lambda w: w <> '') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\n\x0B\x0C\r]')) AS text
        FROM documents)
), sizes AS (
    SELECT unnest([1, 2, 3, 4]) AS size
), counts AS (
    SELECT lang, size, phrase, count(*) AS a
    FROM (
        SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
                                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM pieces CROSS JOIN sizes
        WHERE len(words) >= size)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(a) AS n FROM counts WHERE size = 1 GROUP BY lang
), frequent AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE a >= 30
), cuts AS (
    SELECT lang, phrase, size, a, k, array_to_string(words[1:k], ' ') AS left_part, array_to_string(words[k + 1:], ' ') AS right_part
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent WHERE size > 1)
), scored AS (
    SELECT c.*, x.a AS l, y.a AS r, 2000000::HUGEINT * c.a // (x.a + y.a) AS score
    FROM cuts c
    JOIN frequent x ON x.lang = c.lang AND x.phrase = c.left_part
    JOIN frequent y ON y.lang = c.lang AND y.phrase = c.right_part
), lowest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), around AS (
    SELECT lang, phrase, max(a) AS most
    FROM (SELECT lang, a, unnest([array_to_string(words[:-2], ' '), array_to_string(words[2:], ' ')]) AS phrase FROM frequent WHERE size > 2)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM lowest JOIN totals USING (lang) LEFT JOIN around USING (lang, phrase)
WHERE most IS NULL OR 100 * most < 80 * a
QUALIFY rank <= 2000
"""
