WITH c AS (
    SELECT _source.source_location AS source_location, count(*) AS count
    FROM tweet_harvest WHERE _source.source_location IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source_location COLLATE "binary") AS INTEGER) AS rank,
       source_location, count
FROM c ORDER BY count DESC, source_location COLLATE "binary" LIMIT 5
