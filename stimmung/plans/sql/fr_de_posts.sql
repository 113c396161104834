posts AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, _id, file_name, _source.source_location AS source_location,
           _source.lang AS lang, _source.main AS main, _source.sentiment AS sentiment,
           coalesce(regexp_extract_all(lower(_source.main), '[\p{L}\p{N}_]{2,}'), []) AS terms,
           CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER) AS month_num,
           CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 2) AS INTEGER) AS day,
           CAST(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 4) AS INTEGER) AS file_part
    FROM tweet_harvest WHERE _source.lang IN ('fr', 'de')
),
vocab AS (
    SELECT DISTINCT lang, unnest(terms) AS term FROM posts WHERE sentiment IN ('POSITIVE', 'NEGATIVE')
)
