WITH /*harvest_rows*/,
numbered AS (
    SELECT source, tags, row_number() OVER () AS rid FROM harvest_rows WHERE source <> 'twitter' AND tags IS NOT NULL
),
elems AS (
    SELECT source, rid, unnest(tags) AS tag FROM numbered
)
SELECT source, tag, count(*) AS occurrences, count(DISTINCT rid) AS posts
FROM elems WHERE tag IS NOT NULL GROUP BY ALL
