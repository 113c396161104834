WITH /*fr_de_posts*/, /*multinomial_model*/,
neutral AS (SELECT * FROM posts WHERE sentiment = 'NEUTRAL'),
ntf AS (SELECT rid, lang, term, count(*) AS tf FROM (SELECT rid, lang, unnest(terms) AS term FROM neutral) GROUP BY ALL),
kept AS (SELECT ntf.* FROM ntf JOIN voc USING (lang, term)),
kw AS (SELECT *, tf / sqrt(sum(tf * tf) OVER (PARTITION BY rid)) AS w FROM kept),
sums AS (
    SELECT kw.rid,
           sum(kw.w * m.log_prob) FILTER (WHERE m.label = 'POSITIVE') AS sp,
           sum(kw.w * m.log_prob) FILTER (WHERE m.label = 'NEGATIVE') AS sn
    FROM kw JOIN model m ON m.lang = kw.lang AND m.term = kw.term GROUP BY kw.rid
),
priors AS (
    SELECT lang, max(log_prior) FILTER (WHERE label = 'POSITIVE') AS pp, max(log_prior) FILTER (WHERE label = 'NEGATIVE') AS pn
    FROM model GROUP BY lang
)
SELECT n._id, n.file_name, n.lang,
       CASE WHEN (coalesce(pr.pp, -1e300) + coalesce(s.sp, 0)) - (coalesce(pr.pn, -1e300) + coalesce(s.sn, 0)) > 1e-9
            THEN 'POSITIVE' ELSE 'NEGATIVE' END AS predicted,
       s.rid IS NOT NULL AS known
FROM neutral n LEFT JOIN sums s ON s.rid = n.rid LEFT JOIN priors pr ON pr.lang = n.lang
