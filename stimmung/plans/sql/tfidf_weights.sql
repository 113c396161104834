WITH /*fr_de_posts*/,
lab AS (SELECT * FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE') AND len(terms) > 0),
tf AS (SELECT rid, _id, file_name, lang, term, count(*) AS tf FROM (SELECT rid, _id, file_name, lang, unnest(terms) AS term FROM lab) GROUP BY ALL),
n AS (SELECT lang, count(*) AS N FROM lab GROUP BY lang),
dfq AS (SELECT lang, term, count(*) AS df FROM tf GROUP BY ALL),
raw AS (
    SELECT tf.*, tf.tf * (ln((1 + n.N) / (1 + dfq.df)) + 1) AS raw
    FROM tf JOIN dfq USING (lang, term) JOIN n USING (lang)
)
SELECT _id, file_name, lang, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY rid)) AS weight FROM raw
