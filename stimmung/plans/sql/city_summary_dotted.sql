WITH /*parsed_counts*/, /*swiss_gazetteer*/,
keyed AS (
    SELECT *, lower(split_part(replace(regexp_replace(source_location, '[^.áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), '. ', ' '), ' ', 1)) AS city
    FROM parsed_counts
),
sums AS (
    SELECT method, city, sentiment, sum(count) AS count
    FROM keyed
    WHERE city IS NOT NULL AND city NOT IN (SELECT name FROM country_aliases WHERE in_dotted)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY method, city ORDER BY count DESC, sentiment) AS rn FROM sums
)
SELECT r.method, r.city, r.sentiment, r.count, s.latitude, s.longitude, s.country,
       CASE r.sentiment WHEN 'POSITIVE' THEN 'green' WHEN 'NEGATIVE' THEN 'red' END AS colour
FROM ranked r JOIN swiss s USING (city)
WHERE rn = 1
