WITH /*parsed_counts*/, /*flagship_cleaned*/,
sums AS (
    SELECT city, month_num,
           coalesce(sum(CASE WHEN sentiment = 'POSITIVE' THEN count END), 0) AS positive,
           coalesce(sum(CASE WHEN sentiment = 'NEGATIVE' THEN count END), 0) AS negative
    FROM cleaned
    WHERE (method = 'bayes' OR (method = 'given' AND lang = 'en'))
      AND city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
)
SELECT city, month_num, positive, negative, positive + negative AS total,
       positive / (positive + negative) AS ratio,
       CASE WHEN positive / (positive + negative) <= 0.33 THEN 'red'
            WHEN positive / (positive + negative) <= 0.66 THEN 'orange' ELSE 'green' END AS band,
       CAST(floor(positive / (positive + negative) * 100 + 0.5) AS INTEGER) AS percent
FROM sums
