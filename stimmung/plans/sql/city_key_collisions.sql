WITH per_spelling AS (
    SELECT _source.source_location AS source_location, count(*) AS n
    FROM tweet_harvest WHERE _source.source_location IS NOT NULL
    GROUP BY 1
),
keyed AS (
    SELECT *, lower(split_part(regexp_replace(source_location, '[^áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), ' ', 1)) AS city
    FROM per_spelling
),
kept AS (
    SELECT * FROM keyed WHERE city <> '' AND city NOT IN (SELECT name FROM country_aliases)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, source_location COLLATE "binary") AS rn FROM kept
)
SELECT city, count(*) AS spellings, sum(n) AS posts,
       max(CASE WHEN rn = 1 THEN source_location END) AS top_spelling
FROM ranked GROUP BY city
