WITH /*tweet_rows*/,
days AS (
    SELECT lang, month_num, day, make_date(2020, month_num, day) AS d,
           count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
           count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative
    FROM tweet_rows
    WHERE lang IN ('en', 'fr', 'de') AND sentiment IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
),
usual AS (
    SELECT a.lang, a.d, sum(b.positive) / sum(b.positive + b.negative) AS p
    FROM days a JOIN days b ON a.lang = b.lang AND a.d - b.d BETWEEN 1 AND 28
    GROUP BY ALL
),
scored AS (
    SELECT days.*, p, CASE WHEN p > 0 AND p < 1
        THEN (positive - (positive + negative) * p) / sqrt((positive + negative) * p * (1 - p)) END AS z
    FROM days LEFT JOIN usual USING (lang, d)
)
SELECT lang, month_num, day, positive, negative, p AS usual_share, z,
       CASE WHEN z >= 3 THEN 'up' WHEN z <= -3 THEN 'down' END AS swing
FROM scored
