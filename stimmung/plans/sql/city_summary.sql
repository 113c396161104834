WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
sums AS (
    SELECT method, city, sentiment, sum(count) AS count
    FROM cleaned
    WHERE city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY method, city ORDER BY count DESC, sentiment) AS rn FROM sums
)
SELECT r.method, r.city,
       array_to_string(list_transform(regexp_extract_all(r.city, '(\p{L}+|[^\p{L}]+)'),
                                      lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS display_name,
       r.sentiment, r.count, s.latitude, s.longitude, s.country,
       CASE r.sentiment WHEN 'POSITIVE' THEN 'green' WHEN 'NEGATIVE' THEN 'red' END AS colour
FROM ranked r JOIN swiss s USING (city)
WHERE rn = 1
