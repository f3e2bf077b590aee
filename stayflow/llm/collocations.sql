-- The 2000 strongest phrases of two and three words of each language of `documents`.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
phrases AS (
    SELECT lang, length, phrase, count(*) AS f
    FROM (SELECT lang, length, unnest(list_transform(range(1, len(w) - length + 2), lambda i: array_to_string(w[i:i + length - 1], ' '))) AS phrase
          FROM words, (VALUES (1), (2), (3)) lengths(length))
    GROUP BY ALL),
totals AS (SELECT lang, sum(f) AS n FROM phrases WHERE length = 1 GROUP BY lang),
candidates AS (SELECT lang, length, phrase, f AS a, string_split(phrase, ' ') AS w FROM phrases WHERE length > 1 AND f >= 10),
cuts AS (
    SELECT c.lang, c.phrase, k, a, p.f AS l, s.f AS r, (1000000::HUGEINT * a * a) // (p.f::HUGEINT * s.f) AS score
    FROM (SELECT *, unnest(range(1, length)) AS k FROM candidates) c
    JOIN phrases p ON p.lang = c.lang AND p.phrase = array_to_string(w[:k], ' ')
    JOIN phrases s ON s.lang = c.lang AND s.phrase = array_to_string(w[k + 1:], ' ')),
weakest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
longer AS (
    SELECT lang, phrase, max(a) AS a
    FROM (SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM candidates WHERE length = 3)
    GROUP BY ALL),
kept AS (SELECT weakest.* FROM weakest LEFT JOIN longer USING (lang, phrase) WHERE longer.a IS NULL OR 100 * longer.a < 50 * weakest.a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r,
       n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
