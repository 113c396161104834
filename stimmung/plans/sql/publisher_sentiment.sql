WITH n AS (
    SELECT _source.publisher AS publisher, _source.sentiment AS sentiment,
           CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER) AS month_num
    FROM news_harvest
),
agg AS (
    SELECT publisher, month_num, count(*) AS rows,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative
    FROM n GROUP BY ALL
)
SELECT *, CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS positive_share FROM agg
