WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
cantons AS (
    SELECT s.city, nullif(CASE WHEN len(string_split(g.address, ',')) >= 5
                               THEN trim(string_split(g.address, ',')[-5]) END, '') AS canton
    FROM swiss s JOIN gazetteer g USING (place_id)
)
SELECT canton, month_num, lang, count(DISTINCT city) AS cities,
       coalesce(sum(count) FILTER (WHERE sentiment = 'POSITIVE'), 0) AS positive,
       coalesce(sum(count) FILTER (WHERE sentiment = 'NEGATIVE'), 0) AS negative,
       coalesce(sum(count) FILTER (WHERE sentiment = 'POSITIVE'), 0) / sum(count) AS positive_share
FROM cleaned JOIN cantons USING (city)
WHERE (method = 'bayes' OR (method = 'given' AND lang = 'en'))
  AND city NOT IN (SELECT name FROM country_aliases) AND sentiment IN ('POSITIVE', 'NEGATIVE')
GROUP BY canton, month_num, lang
