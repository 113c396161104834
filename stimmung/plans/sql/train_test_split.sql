WITH /*fr_de_posts*/
SELECT _id, file_name, lang, sentiment,
       ('0x' || substr(md5('42:' || _id), 1, 8))::BIGINT % 10 = 0 AS is_test
FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE') AND len(terms) > 0
