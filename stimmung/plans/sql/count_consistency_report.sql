WITH /*parsed_counts*/,
sel AS (
    SELECT * FROM parsed_counts
    WHERE lang IN ('fr', 'de') AND sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
),
agg AS (
    SELECT lang, month, source_location,
           coalesce(sum(CASE WHEN method = 'given' THEN count END), 0) AS given_total,
           coalesce(sum(CASE WHEN method = 'bayes' THEN count END), 0) AS bayes_total,
           coalesce(sum(CASE WHEN method = 'given' AND sentiment = 'POSITIVE' THEN count END), 0) AS gp,
           coalesce(sum(CASE WHEN method = 'bayes' AND sentiment = 'POSITIVE' THEN count END), 0) AS bp,
           coalesce(sum(CASE WHEN method = 'given' AND sentiment = 'NEGATIVE' THEN count END), 0) AS gn,
           coalesce(sum(CASE WHEN method = 'bayes' AND sentiment = 'NEGATIVE' THEN count END), 0) AS bn
    FROM sel GROUP BY ALL
)
SELECT lang, month, source_location, given_total, bayes_total,
       bp < gp AS positive_fell, bn < gn AS negative_fell, given_total = bayes_total AS balanced
FROM agg
