WITH /*harvest_rows*/,
files AS (
    SELECT file_name, source, count(*) AS records, count(DISTINCT _id) AS distinct_ids
    FROM harvest_rows GROUP BY ALL
),
parsed AS (
    SELECT *, regexp_extract(file_name, '[^/]*$') AS base, split_part(file_name, '/', 1) AS folder,
              regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS parent
    FROM files
)
SELECT file_name, source, folder,
       CAST(regexp_extract(base, '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER) AS month_num,
       ['january','february','march','april','may','june','july','august','september','october','november','december'][
           CAST(regexp_extract(base, '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER)] AS month,
       CAST(regexp_extract(base, '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 2) AS INTEGER) AS day,
       CAST(regexp_extract(base, '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 4) AS INTEGER) AS file_part,
       records, distinct_ids,
       parent IS DISTINCT FROM ['january','february','march','april','may','june','july','august','september','october','november','december'][
           CAST(regexp_extract(base, '^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$', 3) AS INTEGER)] AS late
FROM parsed
