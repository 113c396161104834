WITH /*tweet_rows*/,
c AS (
    SELECT lang, month_num, source_location, sentiment, count(*) AS count
    FROM tweet_rows WHERE lang IN ('en', 'fr', 'de') GROUP BY ALL
)
SELECT lang, month_num, source_location, sentiment, count,
       CAST(row_number() OVER (PARTITION BY lang, month_num
                               ORDER BY source_location COLLATE "binary" NULLS FIRST,
                                        sentiment COLLATE "binary" NULLS FIRST) AS INTEGER) AS line_no
FROM c
