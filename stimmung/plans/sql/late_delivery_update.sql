WITH /*tweet_rows*/,
keyed AS (
    SELECT month_num, lang, sentiment,
           lower(split_part(regexp_replace(source_location, '[^áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), ' ', 1)) AS city,
           split_part(file_name, '/', 1) <> lower(monthname(make_date(2020, month_num, 1))) AS late
    FROM tweet_rows
    WHERE lang IN ('en', 'fr', 'de') AND sentiment IN ('POSITIVE', 'NEGATIVE') AND source_location IS NOT NULL
),
sums AS (
    SELECT month_num, lang, city,
           count(*) FILTER (WHERE sentiment = 'POSITIVE' AND NOT late) AS positive_before,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE' AND NOT late) AS negative_before,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_after,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_after
    FROM keyed
    WHERE city <> '' AND city NOT IN (SELECT name FROM country_aliases)
    GROUP BY ALL HAVING bool_or(late)
)
SELECT *,
       CASE WHEN positive_before > negative_before THEN 'POSITIVE' WHEN negative_before > 0 THEN 'NEGATIVE' END AS winner_before,
       CASE WHEN positive_after > negative_after THEN 'POSITIVE' WHEN negative_after > 0 THEN 'NEGATIVE' END AS winner_after
FROM sums
