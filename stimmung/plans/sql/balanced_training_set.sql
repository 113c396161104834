WITH /*fr_de_posts*/,
polar AS (SELECT * FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE')),
n_neg AS (SELECT lang, count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS n FROM polar GROUP BY lang),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY month_num, day, file_part, file_name COLLATE "binary", _id COLLATE "binary") AS ord
    FROM polar WHERE sentiment = 'POSITIVE'
),
kept AS (
    SELECT _id, file_name, lang, sentiment, terms FROM polar WHERE sentiment = 'NEGATIVE'
    UNION ALL
    SELECT pos._id, pos.file_name, pos.lang, pos.sentiment, pos.terms FROM pos JOIN n_neg USING (lang) WHERE pos.ord <= n_neg.n
)
SELECT _id, file_name, lang, sentiment FROM kept WHERE len(terms) > 0
