WITH r AS (
    SELECT 'instagram' AS source, _source.tags AS tags, _source.sentiment AS sentiment FROM insta_harvest
    UNION ALL SELECT 'news', _source.tags, _source.sentiment FROM news_harvest
),
ex AS (
    SELECT source, sentiment, unnest(list_distinct(list_filter(tags, lambda t: t IS NOT NULL))) AS tag
    FROM r WHERE tags IS NOT NULL
),
agg AS (
    SELECT source, tag, count(*) AS posts,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative
    FROM ex GROUP BY ALL
)
SELECT *, CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS positive_share FROM agg
