WITH /*harvest_rows*/,
base AS (
    SELECT source, count(*) AS records, count(DISTINCT _id) AS distinct_ids,
           count(*) FILTER (WHERE no_source) AS null_source, count(*) FILTER (WHERE lang IS NULL) AS null_lang,
           count(DISTINCT file_name) AS files
    FROM harvest_rows GROUP BY source
),
reps AS (
    SELECT source, count(*) AS repeated_ids FROM (
        SELECT source, _id FROM harvest_rows GROUP BY ALL HAVING count(*) > 1) GROUP BY source
),
whole AS (
    SELECT 'twitter' AS source, count(*) AS n FROM (SELECT DISTINCT _id, _source, file_name FROM tweet_harvest)
    UNION ALL SELECT 'instagram', count(*) FROM (SELECT DISTINCT _id, _source, file_name FROM insta_harvest)
    UNION ALL SELECT 'news', count(*) FROM (SELECT DISTINCT _id, _source, file_name FROM news_harvest)
),
late AS (
    SELECT source, count(*) FILTER (WHERE regexp_extract(file_name, '([^/]*)/[^/]*$', 1) IS DISTINCT FROM
        ['january','february','march','april','may','june','july','august','september','october','november','december'][
            CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER)]) AS late_files
    FROM (SELECT DISTINCT source, file_name FROM harvest_rows) GROUP BY source
)
SELECT b.source, b.records, b.distinct_ids, coalesce(r.repeated_ids, 0) AS repeated_ids,
       b.records - w.n AS exact_repeats, b.null_source, b.null_lang, b.files, l.late_files
FROM base b LEFT JOIN reps r USING (source) JOIN whole w USING (source) JOIN late l USING (source)
