WITH /*swiss_gazetteer*/,
t AS (
    SELECT _source.lang AS lang,
           CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER) AS month_num,
           _source.source_location AS source_location,
           lower(split_part(regexp_replace(_source.source_location, '[^áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), ' ', 1)) AS city
    FROM tweet_harvest WHERE _source.lang IS NOT NULL
),
flags AS (
    SELECT t.*, (t.city IS NOT NULL AND t.city <> '' AND t.city NOT IN (SELECT name FROM country_aliases)) AS kept,
           t.city IN (SELECT city FROM swiss) AS is_swiss
    FROM t
)
SELECT lang, month_num, count(*) AS posts, count(source_location) AS located,
       count(*) FILTER (WHERE kept) AS keyed, count(*) FILTER (WHERE kept AND is_swiss) AS mapped
FROM flags GROUP BY ALL
