WITH /*parsed_counts*/, /*flagship_cleaned*/
SELECT method, city, sentiment, sum(count) AS total
FROM cleaned
WHERE city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
  AND sentiment IN ('POSITIVE', 'NEGATIVE')
GROUP BY ALL
