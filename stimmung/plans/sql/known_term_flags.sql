WITH /*fr_de_posts*/,
hits AS (
    SELECT DISTINCT p.rid FROM (SELECT rid, lang, unnest(terms) AS term FROM posts WHERE sentiment = 'NEUTRAL') p
    JOIN vocab v ON v.lang = p.lang AND v.term = p.term
)
SELECT _id, file_name, lang, rid IN (SELECT rid FROM hits) AS known FROM posts WHERE sentiment = 'NEUTRAL'
