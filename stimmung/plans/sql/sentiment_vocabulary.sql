WITH /*fr_de_posts*/
SELECT lang, term, bool_or(sentiment = 'POSITIVE') AS in_positive, bool_or(sentiment = 'NEGATIVE') AS in_negative
FROM (SELECT DISTINCT rid, lang, sentiment, unnest(terms) AS term FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE'))
GROUP BY ALL
