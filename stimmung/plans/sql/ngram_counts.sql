WITH /*fr_de_posts*/,
grams AS (
    SELECT rid, lang, 1 AS n, unnest(terms) AS ngram FROM posts
    UNION ALL
    SELECT rid, lang, 2 AS n, unnest(list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1])) FROM posts
)
SELECT lang, CAST(n AS INTEGER) AS n, ngram, count(*) AS occurrences, count(DISTINCT rid) AS posts
FROM grams GROUP BY ALL
