WITH /*fr_de_posts*/, /*bernoulli_model*/
SELECT p.lang, p.month_num, p.source_location, coalesce(b.predicted, p.sentiment) AS sentiment, count(*) AS count
FROM posts p LEFT JOIN bpred b ON b.rid = p.rid
WHERE p.sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
GROUP BY ALL
