WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS each(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS own,
           '[_' || filter_order[:step - 1] || ']' AS earlier
    FROM orders, range(1, 6) AS places(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), counted AS (
    SELECT part, filter_order, step, own,
           count(*) FILTER (NOT fails_here AND NOT is_gone) AS kept,
           count(*) FILTER (fails_here AND NOT is_gone) AS removed,
           count(*) FILTER (fails_here AND is_gone) AS redundant,
           count(*) FILTER (fails = own) AS unique_fails,
           count(*) FILTER (fails_here AND NOT is_gone AND is_good) AS good_lost,
           count(*) FILTER (fails_here AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM (SELECT *, contains(fails, own) AS fails_here, regexp_matches(fails, earlier) AS is_gone
          FROM failures, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
