WITH counts AS (
    SELECT 'twitter' AS source, 'source_location' AS field, count(_source.source_location) AS present FROM tweet_harvest
    UNION ALL SELECT 'twitter', 'lang', count(_source.lang) FROM tweet_harvest
    UNION ALL SELECT 'twitter', 'main', count(_source.main) FROM tweet_harvest
    UNION ALL SELECT 'twitter', 'sentiment', count(_source.sentiment) FROM tweet_harvest
    UNION ALL SELECT 'instagram', 'lang', count(_source.lang) FROM insta_harvest
    UNION ALL SELECT 'instagram', 'main', count(_source.main) FROM insta_harvest
    UNION ALL SELECT 'instagram', 'sentiment', count(_source.sentiment) FROM insta_harvest
    UNION ALL SELECT 'instagram', 'tags', count(_source.tags) FROM insta_harvest
    UNION ALL SELECT 'news', 'lang', count(_source.lang) FROM news_harvest
    UNION ALL SELECT 'news', 'title', count(_source.title) FROM news_harvest
    UNION ALL SELECT 'news', 'extract', count(_source.extract) FROM news_harvest
    UNION ALL SELECT 'news', 'sentiment', count(_source.sentiment) FROM news_harvest
    UNION ALL SELECT 'news', 'tags', count(_source.tags) FROM news_harvest
    UNION ALL SELECT 'news', 'publisher', count(_source.publisher) FROM news_harvest
)
SELECT source, field, present FROM counts WHERE present > 0
