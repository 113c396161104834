WITH /*parsed_counts*/, /*flagship_cleaned*/, /*swiss_gazetteer*/,
keys AS (
    SELECT DISTINCT city FROM cleaned
    WHERE city IS NOT NULL AND city <> '' AND city NOT IN (SELECT name FROM country_aliases)
)
SELECT k.city, g.place_id, g.latitude, g.longitude, g.country
FROM keys k LEFT JOIN chosen_gazetteer g USING (city)
