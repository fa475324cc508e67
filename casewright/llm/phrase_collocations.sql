WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces))
    GROUP BY ALL HAVING f >= 100
), inner_phrases AS (
    SELECT lang, f, words[start:start + size - 1] AS words
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(2, len(words))) AS size FROM frequent))
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN inner_phrases USING (lang, words, f)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           n::BIGINT AS n, (1000 * totals.n * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
