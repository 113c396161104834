WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
sums AS (
    SELECT lang, city, sentiment, sum(count) AS count
    FROM cleaned
    WHERE method = 'bayes' AND lang IN ('fr', 'de')
      AND city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, city ORDER BY count DESC, sentiment) AS rn FROM sums
)
SELECT r.lang, r.city, r.sentiment, r.count, s.latitude, s.longitude
FROM ranked r JOIN swiss s USING (city)
WHERE rn = 1
