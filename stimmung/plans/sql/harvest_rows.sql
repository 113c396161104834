harvest_rows AS (
    SELECT 'twitter' AS source, _id, file_name, _source IS NULL AS no_source, _source.lang AS lang,
           _source.sentiment AS sentiment, NULL::VARCHAR[] AS tags
    FROM tweet_harvest
    UNION ALL
    SELECT 'instagram', _id, file_name, _source IS NULL, _source.lang, _source.sentiment, _source.tags FROM insta_harvest
    UNION ALL
    SELECT 'news', _id, file_name, _source IS NULL, _source.lang, _source.sentiment, _source.tags FROM news_harvest
),
harvest_dated AS (
    SELECT *, CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER) AS month_num
    FROM harvest_rows
)
