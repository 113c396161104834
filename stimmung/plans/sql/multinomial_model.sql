lab AS (SELECT * FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE') AND len(terms) > 0),
tf AS (SELECT rid, lang, sentiment AS label, term, count(*) AS tf
       FROM (SELECT rid, lang, sentiment, unnest(terms) AS term FROM lab) GROUP BY ALL),
w AS (SELECT *, tf / sqrt(sum(tf * tf) OVER (PARTITION BY rid)) AS w FROM tf),
s_ct AS (SELECT lang, label, term, sum(w) AS s_ct FROM w GROUP BY ALL),
voc AS (SELECT DISTINCT lang, term FROM tf),
v AS (SELECT lang, count(*) AS v FROM voc GROUP BY lang),
s_c AS (SELECT lang, label, sum(s_ct) AS s_c FROM s_ct GROUP BY ALL),
sizes AS (
    SELECT l.lang, x.label, count(lab.rid) FILTER (WHERE lab.sentiment = x.label) AS n_c, count(lab.rid) AS big_n
    FROM (SELECT DISTINCT lang FROM lab) l CROSS JOIN (SELECT unnest(['NEGATIVE', 'POSITIVE']) AS label) x
    JOIN lab ON lab.lang = l.lang GROUP BY ALL
),
model AS (
    SELECT voc.lang, x.label, voc.term,
           ln((coalesce(s_ct.s_ct, 0) + 1.0) / (coalesce(s_c.s_c, 0) + 1.0 * v.v)) AS log_prob,
           CASE WHEN sizes.n_c > 0 THEN ln(sizes.n_c / sizes.big_n) END AS log_prior
    FROM voc CROSS JOIN (SELECT unnest(['NEGATIVE', 'POSITIVE']) AS label) x
    JOIN v ON v.lang = voc.lang
    JOIN sizes ON sizes.lang = voc.lang AND sizes.label = x.label
    LEFT JOIN s_ct ON s_ct.lang = voc.lang AND s_ct.label = x.label AND s_ct.term = voc.term
    LEFT JOIN s_c ON s_c.lang = voc.lang AND s_c.label = x.label
)
