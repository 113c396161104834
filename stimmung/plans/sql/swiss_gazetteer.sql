chosen_gazetteer AS (
    SELECT city, place_id, latitude, longitude,
           CASE WHEN len(string_split(address, ',')) >= 3
                THEN regexp_replace(string_split(address, ',')[-3], '^\s+|\s+$', '', 'g') END AS country
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY priority, place_id) AS rn
        FROM gazetteer
    ) g
    WHERE rn = 1
),
swiss AS (
    SELECT city, place_id, latitude, longitude, country FROM chosen_gazetteer WHERE country = 'Suisse'
)
