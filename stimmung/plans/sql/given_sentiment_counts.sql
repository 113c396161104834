WITH /*tweet_rows*/
SELECT lang, month_num,
       ['january','february','march','april','may','june','july','august','september','october',
        'november','december'][month_num] AS month,
       source_location, sentiment, count(*) AS count
FROM tweet_rows WHERE lang IN ('en', 'fr', 'de')
GROUP BY ALL
