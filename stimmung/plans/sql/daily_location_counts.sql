WITH /*tweet_rows*/
SELECT lang, month_num, day, source_location, sentiment, count(*) AS count
FROM tweet_rows WHERE lang IN ('en', 'fr', 'de')
GROUP BY ALL
