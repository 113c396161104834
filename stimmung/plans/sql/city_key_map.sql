WITH locs AS (
    SELECT DISTINCT _source.source_location AS source_location FROM tweet_harvest
    WHERE _source.source_location IS NOT NULL
),
keyed AS (
    SELECT source_location,
           lower(split_part(regexp_replace(source_location, '[^áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), ' ', 1)) AS city
    FROM locs
)
SELECT source_location, city, (city <> '' AND city NOT IN (SELECT name FROM country_aliases)) AS kept
FROM keyed
