WITH /*harvest_rows*/
SELECT source, lang, count(*) AS rows,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE sentiment IS NULL) AS null_label,
       count(*) FILTER (WHERE sentiment NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')) AS other_label
FROM harvest_rows GROUP BY ALL
