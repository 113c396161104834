WITH /*fr_de_posts*/
SELECT lang, sentiment, term, count(*) AS count
FROM (SELECT lang, sentiment, unnest(terms) AS term FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL'))
GROUP BY ALL
