WITH /*harvest_rows*/,
agg AS (
    SELECT source, lang, month_num, count(*) AS rows,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
           count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral
    FROM harvest_dated WHERE lang IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS positive_share FROM agg
