lab AS (SELECT * FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE') AND len(terms) > 0),
pres AS (SELECT DISTINCT rid, lang, sentiment AS label, unnest(terms) AS term FROM lab),
df_ct AS (SELECT lang, label, term, count(*) AS df_ct FROM pres GROUP BY ALL),
voc AS (SELECT DISTINCT lang, term FROM pres),
sizes AS (
    SELECT l.lang, x.label, count(lab.rid) FILTER (WHERE lab.sentiment = x.label) AS n_c, count(lab.rid) AS big_n
    FROM (SELECT DISTINCT lang FROM lab) l CROSS JOIN (SELECT unnest(['NEGATIVE', 'POSITIVE']) AS label) x
    JOIN lab ON lab.lang = l.lang GROUP BY ALL
),
model AS (
    SELECT voc.lang, x.label, voc.term,
           ln((coalesce(d.df_ct, 0) + 0.5) / (s.n_c + 1.0)) AS log_p,
           ln(1 - (coalesce(d.df_ct, 0) + 0.5) / (s.n_c + 1.0)) AS log_not_p,
           ln((s.n_c + 0.5) / (s.big_n + 1.0)) AS log_prior
    FROM voc CROSS JOIN (SELECT unnest(['NEGATIVE', 'POSITIVE']) AS label) x
    JOIN sizes s ON s.lang = voc.lang AND s.label = x.label
    LEFT JOIN df_ct d ON d.lang = voc.lang AND d.label = x.label AND d.term = voc.term
),
bpred AS (
    SELECT n.rid, n._id, n.file_name, n.lang,
           CASE WHEN (b.bp + h.dp) - (b.bn + h.dn) > 1e-9 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS predicted
    FROM posts n
    JOIN (SELECT p.rid,
                 sum(m.log_p - m.log_not_p) FILTER (WHERE m.label = 'POSITIVE') AS dp,
                 sum(m.log_p - m.log_not_p) FILTER (WHERE m.label = 'NEGATIVE') AS dn
          FROM (SELECT DISTINCT rid, lang, unnest(terms) AS term FROM posts WHERE sentiment = 'NEUTRAL') p
          JOIN model m ON m.lang = p.lang AND m.term = p.term GROUP BY p.rid) h ON h.rid = n.rid
    JOIN (SELECT lang,
                 max(log_prior) FILTER (WHERE label = 'POSITIVE') + sum(log_not_p) FILTER (WHERE label = 'POSITIVE') AS bp,
                 max(log_prior) FILTER (WHERE label = 'NEGATIVE') + sum(log_not_p) FILTER (WHERE label = 'NEGATIVE') AS bn
          FROM model GROUP BY lang) b ON b.lang = n.lang
)
