WITH v AS (
    SELECT 'twitter' AS source, 'source_location' AS field, _source.source_location AS value FROM tweet_harvest
    UNION ALL SELECT 'twitter', 'lang', _source.lang FROM tweet_harvest
    UNION ALL SELECT 'twitter', 'sentiment', _source.sentiment FROM tweet_harvest
    UNION ALL SELECT 'instagram', 'lang', _source.lang FROM insta_harvest
    UNION ALL SELECT 'instagram', 'sentiment', _source.sentiment FROM insta_harvest
    UNION ALL SELECT 'news', 'lang', _source.lang FROM news_harvest
    UNION ALL SELECT 'news', 'sentiment', _source.sentiment FROM news_harvest
    UNION ALL SELECT 'news', 'publisher', _source.publisher FROM news_harvest
)
SELECT source, field, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL
