WITH r AS (
    SELECT 'twitter' AS source, _id, file_name, CAST(to_json(_source) AS VARCHAR) AS v FROM tweet_harvest
    UNION ALL SELECT 'instagram', _id, file_name, CAST(to_json(_source) AS VARCHAR) FROM insta_harvest
    UNION ALL SELECT 'news', _id, file_name, CAST(to_json(_source) AS VARCHAR) FROM news_harvest
)
SELECT source, _id AS id, count(*) AS rows, count(DISTINCT file_name) AS files,
       count(DISTINCT coalesce(v, '<null>')) AS versions
FROM r GROUP BY source, _id HAVING count(*) > 1
