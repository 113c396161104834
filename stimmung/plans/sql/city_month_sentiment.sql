WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
sums AS (
    SELECT city, month, month_num, lang, sentiment, sum(count) AS count
    FROM cleaned
    WHERE (method = 'bayes' OR (method = 'given' AND lang = 'en'))
      AND city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, month_num, lang ORDER BY count DESC, sentiment) AS rn
    FROM sums
)
SELECT r.city, r.month, r.month_num, r.lang, r.sentiment, r.count, s.latitude, s.longitude
FROM ranked r JOIN swiss s USING (city)
WHERE rn = 1
