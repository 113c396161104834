WITH /*fr_de_posts*/
SELECT p._id, p.file_name, p.lang, p.term
FROM (SELECT DISTINCT rid, _id, file_name, lang, unnest(terms) AS term FROM posts) p
JOIN vocab v ON v.lang = p.lang AND v.term = p.term
