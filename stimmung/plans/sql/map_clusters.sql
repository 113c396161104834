WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
sums AS (
    SELECT city, month, month_num, lang, sentiment, sum(count) AS count
    FROM cleaned
    WHERE (method = 'bayes' OR (method = 'given' AND lang = 'en'))
      AND city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
      AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, month_num, lang ORDER BY count DESC, sentiment) AS rn
    FROM sums
),
winners AS (
    SELECT r.city, r.month_num, r.lang, r.sentiment, r.count, s.latitude, s.longitude
    FROM ranked r JOIN swiss s USING (city) WHERE rn = 1
),
markers AS (
    SELECT month_num, city, sentiment, sum(count) AS count, any_value(latitude) AS latitude,
           any_value(longitude) AS longitude
    FROM winners GROUP BY month_num, city, sentiment
),
cells AS (
    SELECT m.*, z.zoom,
           CAST(floor((256.0 * pow(2.0, z.zoom) / 80.0) * (longitude + 180.0) / 360.0) AS BIGINT) AS cell_x,
           CAST(floor((256.0 * pow(2.0, z.zoom) / 80.0) * (1.0 - ln(tan(pi() / 4 + latitude * pi() / 360.0)) / pi()) / 2.0) AS BIGINT) AS cell_y
    FROM markers m, (SELECT unnest(range(8, 16)) AS zoom) z
),
agg AS (
    SELECT month_num, CAST(zoom AS INTEGER) AS zoom, cell_x, cell_y, count(*) AS markers, sum(count) AS total,
           coalesce(sum(CASE WHEN sentiment = 'POSITIVE' THEN count END), 0) AS positive
    FROM cells GROUP BY ALL
)
SELECT *, positive / total AS ratio,
       CASE WHEN positive / total <= 0.33 THEN 'red' WHEN positive / total <= 0.66 THEN 'orange' ELSE 'green' END AS band,
       CAST(floor(positive / total * 100 + 0.5) AS INTEGER) AS percent
FROM agg
